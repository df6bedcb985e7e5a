WITH tags AS (
    SELECT unnest(map_entries(TRY_CAST(readable_json(body) AS MAP(VARCHAR, JSON)))) AS tag
    FROM source_documents
    WHERE doc_kind = 'tag_dump'
), urls AS (
    SELECT url, lower(authority(url)) AS host, regexp_replace(host, '^www\.', '') AS domain,
           list_sort(list(DISTINCT category)) AS categories
    FROM (
        SELECT string_split(tag.key, '/')[-1] AS category,
               unnest(json_extract_string(tag.value, '$.urls[*]')) AS url
        FROM tags
    )
    WHERE NOT contains(url, '*') AND contains(url, '://')
    GROUP BY url
)
SELECT host_key(domain) AS surt_host_name,
       host_key(host) || ')' || path_and_query(url) AS surt_url_key, domain, url, categories
FROM urls
WHERE contains(domain, '.') AND surt_host_name IS NOT NULL AND surt_url_key IS NOT NULL
