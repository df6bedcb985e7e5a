WITH RECURSIVE reached (topic, wiki, category, depth) AS (
    SELECT topic, wiki, category, 1 FROM translate_categories
    UNION
    SELECT topic, wiki, child, depth + 1
    FROM reached JOIN subcategory_links USING (wiki, category)
    WHERE depth < 4
)
SELECT wiki, topic, title, min(depth) AS depth
FROM reached JOIN category_articles USING (wiki, category)
GROUP BY ALL
