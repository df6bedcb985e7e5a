WITH table_rows AS (
    SELECT page_ord, unnest(pieces) AS markup, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT *, flatten([
            regexp_split_to_array(it, '\n\|-')[2:]
            FOR it IN regexp_extract_all(wikitext, '(?s)\{\|.*?\|\}')
        ]) AS pieces
        FROM wiki_pages
    )
    WHERE wiki_lang = 'en' AND coalesce(list_id, '') NOT IN ('rsp', 'rsp_x', 'rsp_further')
), parts AS (
    SELECT *, [trimmed(cell) FOR cell IN CASE
        WHEN contains(markup, '||') THEN string_split(markup, '||')
        ELSE regexp_split_to_array(markup, '\n[\s\pZ\x0b\x85]*\|')
    END IF trimmed(cell) <> ''] AS cells
    FROM table_rows
), entries AS (
    SELECT *, trim(ltrim(ltrim(without_markup(cells[1]), '|'), '!')) AS source,
           lower(array_to_string(cells, ' ')) AS words
    FROM parts
    WHERE len(cells) >= 2
)
SELECT page_ord, row_number() OVER (PARTITION BY page_ord ORDER BY place)::INTEGER AS entry_no, source,
       CASE WHEN regexp_matches(words, 'unreliable|not reliable') THEN 'generally_unreliable'
            WHEN regexp_matches(words, 'deprecated') THEN 'deprecated'
            WHEN regexp_matches(words, 'blacklist') THEN 'blacklisted'
            WHEN regexp_matches(words, 'situational|no consensus') THEN 'no_consensus'
            WHEN regexp_matches(words, 'reliable|usable') THEN 'generally_reliable'
            ELSE 'unknown' END AS status,
       CASE WHEN len(cells) >= 3 THEN without_markup(cells[-1])[:500] ELSE '' END AS summary,
       short_mentions(markup) AS domains
FROM entries
WHERE length(source) >= 2 AND NOT starts_with(source, '!')
