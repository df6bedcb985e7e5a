SELECT DISTINCT wiki, category, TRY_CAST(member ->> 'ns' AS INTEGER) AS ns, member ->> 'title' AS title
FROM (
    SELECT *, unnest(json_extract(readable_json(body), '$.query.categorymembers[*]')) AS member
    FROM wiki_responses
    WHERE request = 'members' AND wiki IS NOT NULL AND category IS NOT NULL
)
WHERE ns IN (0, 14) AND title IS NOT NULL
