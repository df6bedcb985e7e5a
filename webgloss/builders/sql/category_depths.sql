WITH RECURSIVE reached (wiki, category, depth, topic) USING KEY (wiki, category) AS (
    SELECT wiki, category, 1, min(topic)
    FROM (
        SELECT topic, wiki, category FROM topic_branches
        UNION SELECT topic, wiki, category FROM translate_categories
    )
    GROUP BY wiki, category
    UNION ALL
    SELECT link.wiki, link.child, min(frontier.depth) + 1, min(frontier.topic)
    FROM reached AS frontier
    JOIN subcategory_links AS link USING (wiki, category)
    ANTI JOIN recurring.reached AS seen ON seen.wiki = link.wiki AND seen.category = link.child
    WHERE NOT is_skipped
    GROUP BY link.wiki, link.child
)
SELECT *, depth > 4 AS beyond_limit FROM reached
