WITH pages_with_links AS (
    SELECT document_id, flatten([
        regexp_extract_all(cell, '(?is)<a\s.*?</a>')
        FOR cell IN regexp_extract_all(body, '(?is)<td\b[^>]*>(.*?)</td>', 1)
    ]) AS links
    FROM source_documents
    WHERE doc_kind = 'ranking_list'
), links AS (
    SELECT document_id, place, regexp_extract(link, '>([^<]+)<', 1) AS run,
           regexp_extract(link, '(?i)\shref=("[^"]*"|''[^'']*'')', 1)[2:-2] AS target
    FROM (
        SELECT document_id, unnest(links) AS link, generate_subscripts(links, 1) AS place
        FROM pages_with_links
    )
)
SELECT document_id, row_number() OVER (PARTITION BY document_id ORDER BY place)::INTEGER AS link_no,
       trimmed(text) AS link_name, href
FROM (SELECT *, decoded_html(run) AS text, decoded_html(target) AS href FROM links)
WHERE href LIKE '2025/%.php' AND link_name <> ''
