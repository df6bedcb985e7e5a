WITH entries AS (
    SELECT document_id, unnest(items) AS entry, generate_subscripts(items, 1) AS place
    FROM (
        SELECT document_id, json_extract(readable_json(body), '$[*]') AS items
        FROM source_documents
        WHERE doc_kind = 'registry'
    )
)
SELECT domain, coalesce(entry ->> 'name', '') AS institution_name,
       coalesce(entry ->> 'country', '') AS country
FROM (SELECT *, trim(lower(unnest(entry ->> '$.domains[*]')), '.') AS domain FROM entries)
WHERE contains(domain, '.')
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY document_id DESC, place DESC) = 1
