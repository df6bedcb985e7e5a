WITH entries AS (
    SELECT page_ord, unnest(pieces) AS entry, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(wikitext, '{{Source ODS')[2:] AS pieces FROM wiki_pages)
    JOIN builder_settings ON setting_name = wiki_lang
    WHERE setting_kind = 'extractor' AND setting_value = 'template'
), captures AS (
    SELECT page_ord, place, lower(unnest(found)) AS capture, generate_subscripts(found, 1) AS capture_no,
           regexp_extract_all(entry, '\|nom[\s\pZ]*=[\s\pZ]*(.+?)(?:\n|\|)', 1)[1] AS name
    FROM (
        SELECT *, regexp_extract_all(entry, 'Utilisations domaine\|([^}]+)', 1) AS found FROM entries
    )
)
SELECT page_ord, row_number() OVER (PARTITION BY page_ord ORDER BY place, capture_no)::INTEGER AS entry_no,
       coalesce(trimmed(name), 'unknown') AS source_name,
       regexp_replace(rtrim(trimmed(capture), '/'), '^www\.', '') AS domain
FROM captures
WHERE contains(domain, '.') AND length(domain) >= 4
