WITH RECURSIVE reached (branch, topic, wiki, category, depth) AS (
    SELECT category, topic, wiki, category, 1 FROM topic_branches
    UNION
    SELECT branch, topic, wiki, child, depth + 1
    FROM reached JOIN subcategory_links USING (wiki, category)
    WHERE depth < 4 AND NOT is_skipped
), owned AS (
    SELECT * FROM reached
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY branch, depth) = 1
)
SELECT category, topic, depth, count(title) AS articles
FROM owned LEFT JOIN category_articles USING (wiki, category)
GROUP BY ALL
