WITH sections AS (
    SELECT page_ord, unnest(bodies) AS body, unnest(headings) AS heading,
           generate_subscripts(bodies, 1) AS place
    FROM (
        SELECT *, regexp_split_to_array(wikitext, heading) AS bodies,
               [''] || regexp_extract_all(wikitext, heading, 1) AS headings
        FROM (SELECT *, '(?m)^==[\s\pZ]*(.+?)[\s\pZ]*==[\s\pZ]*$' AS heading FROM wiki_pages)
    )
    JOIN builder_settings ON setting_name = wiki_lang
    WHERE setting_kind = 'extractor' AND setting_value = 'sections'
), mentions AS (
    SELECT page_ord, coalesce(nullif(trimmed(heading), ''), 'general') AS name,
           regexp_replace(unnest(found), '^www\.', '') AS domain,
           [place, generate_subscripts(found, 1)] AS places
    FROM (SELECT *, long_mentions(body) AS found FROM sections)
)
SELECT page_ord, row_number() OVER (PARTITION BY page_ord ORDER BY min(places))::INTEGER AS entry_no,
       arg_min(name, places) AS source_name, domain
FROM mentions
WHERE contains(domain, '.') AND length(domain) >= 4
GROUP BY page_ord, domain
