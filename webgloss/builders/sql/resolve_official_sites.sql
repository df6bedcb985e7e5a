WITH articles AS (
    SELECT wiki, page ->> 'title' AS title, page ->> '$.pageprops.wikibase_item' AS entity
    FROM (
        SELECT wiki, unnest(json_extract(readable_json(body), '$.query.pages.*')) AS page
        FROM wiki_responses
        WHERE request = 'pageprops'
    )
), entities AS (
    SELECT unnest(map_entries(
        TRY_CAST(json_extract(readable_json(body), '$.entities') AS MAP(VARCHAR, JSON))
    )) AS entry
    FROM wiki_responses
    WHERE request = 'entities'
), claims AS (
    SELECT entity, generate_subscripts(claims, 1)::INTEGER AS claim_pos,
           unnest(claims) ->> '$.mainsnak.datavalue.value' AS url
    FROM (
        SELECT entry.key AS entity, json_extract(entry.value, '$.claims.P856[*]') AS claims
        FROM entities
    )
), sites AS (
    SELECT DISTINCT wiki, title, entity, claim_pos, url,
           regexp_replace(host_name(host), '^www\.', '') AS name
    FROM articles JOIN (SELECT *, authority(url) AS host FROM claims) USING (entity)
    WHERE wiki IS NOT NULL AND title IS NOT NULL AND entity <> '' AND url IS NOT NULL
)
SELECT *, host_key(domain) AS surt_host_name
FROM (SELECT * EXCLUDE (name), CASE WHEN contains(name, '.') THEN name END AS domain FROM sites)
