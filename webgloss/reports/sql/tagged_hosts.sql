SELECT *
FROM (
    SELECT unnest(['any', 'several', 'news']) AS selection, surt_host_name, crawl, domain, categories
    FROM host_index JOIN build_host_tags USING (surt_host_name)
)
WHERE CASE selection
    WHEN 'several' THEN len(categories) > 1
    WHEN 'news' THEN list_contains(categories, 'news')
    ELSE true
END
