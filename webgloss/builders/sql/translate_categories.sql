WITH links AS (
    SELECT category AS en_title,
           unnest(json_extract(readable_json(body), '$.query.pages.*.langlinks[*]'))
               ::MAP(VARCHAR, VARCHAR) AS link
    FROM wiki_responses
    WHERE request = 'langlinks' AND wiki = 'en'
), starts AS (
    SELECT topic, category AS en_title, true AS is_curated FROM curated_categories
    UNION SELECT topic, category, false FROM topic_branches
)
SELECT topic, en_title, link['lang'] AS wiki, link['*'] AS category, bool_or(is_curated) AS curated
FROM starts JOIN links USING (en_title)
WHERE wiki IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
