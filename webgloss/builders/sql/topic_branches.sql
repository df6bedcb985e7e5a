SELECT lower(replace(replace(replace(child, 'Category:', ''), ' websites', ''), ' ', '_')) AS topic,
       wiki, child AS category
FROM subcategory_links
WHERE wiki = 'en' AND subcategory_links.category = 'Category:Websites by topic' AND NOT is_skipped
