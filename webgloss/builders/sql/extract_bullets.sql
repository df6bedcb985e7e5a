WITH bullets AS (
    SELECT page_ord, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(wikitext, '(?m)^\*+[\s\pZ\x0b\x85]*(.+)', 1) AS texts
        FROM wiki_pages
    )
    WHERE wiki_lang = 'en' AND coalesce(list_id, '') NOT IN ('rsp', 'rsp_x', 'rsp_further')
)
SELECT page_ord, row_number() OVER (PARTITION BY page_ord ORDER BY place)::INTEGER AS entry_no,
       without_markup(head)[:200] AS source,
       CASE WHEN contains(lower(text), 'unreliable') THEN 'generally_unreliable'
            WHEN contains(lower(text), 'deprecated') THEN 'deprecated'
            WHEN contains(lower(text), 'reliable') THEN 'generally_reliable'
            WHEN contains(lower(text), 'situational') THEN 'no_consensus'
            ELSE 'unknown' END AS status,
       without_markup(text)[:500] AS summary, short_mentions(text) AS domains
FROM (SELECT *, regexp_split_to_array(text, '–|—')[1] AS head FROM bullets)
WHERE length(source) >= 2
