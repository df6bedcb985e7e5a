WITH table_rows AS (
    SELECT page_ord, unnest(pieces) AS markup, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, regexp_split_to_array(wikitext, '\n\|-') AS pieces FROM wiki_pages)
    WHERE wiki_lang = 'en' AND list_id IN ('rsp', 'rsp_x', 'rsp_further')
), parts AS (
    -- These patterns cannot look ahead, so "||" is hidden while a row is split at single bars.
    SELECT *, [
        replace(cell, chr(1), '||')
        FOR cell IN regexp_split_to_array(replace(markup, '||', chr(1)), '\n[\s\pZ\x0b\x85]*\|')[2:]
    ] AS cells, coalesce(
        [
            word[3:]
            FOR word IN regexp_split_to_array(regexp_extract(markup, 'class="([^"]*)"', 1), '[\s\pZ]')
            IF word IN ('s-gr', 's-nc', 's-gu', 's-d', 's-b')
        ][1],
        lower(regexp_extract(markup, '(?i)\{\{(?:WP:)?RSPSTATUS\|([\pL\pN_]+)', 1))
    ) AS code
    FROM table_rows
), entries AS (
    SELECT *, without_markup(first_cell) AS name, CASE code
        WHEN 'gr' THEN 'generally_reliable' WHEN 'nc' THEN 'no_consensus'
        WHEN 'gu' THEN 'generally_unreliable' WHEN 'd' THEN 'deprecated' WHEN 'b' THEN 'blacklisted'
    END AS status
    FROM (
        SELECT *, regexp_replace(cells[1], 'data-sort-value="[^"]*"[\s\pZ]*\|', '', 'g') AS first_cell
        FROM parts
    )
)
SELECT page_ord, row_number() OVER (PARTITION BY page_ord ORDER BY place)::INTEGER AS entry_no,
       CASE WHEN length(name) >= 2 THEN name
            ELSE replace(regexp_extract(markup, 'id="([^"]+)"', 1), '_', ' ') END AS source,
       status, CASE WHEN len(cells) >= 3 THEN without_markup(cells[-1])[:500] ELSE '' END AS summary,
       short_mentions(markup) AS domains
FROM entries
WHERE status IS NOT NULL AND length(source) >= 2
