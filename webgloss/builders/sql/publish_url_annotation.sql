SELECT page_id, url, surt_host_name, surt_host_name || ')' || path_and_query(url) AS url_surtkey,
       split_part(surt_host_name, ',', 1) AS url_host_tld
FROM (SELECT *, host_key(host) AS surt_host_name FROM (SELECT *, authority(url) AS host FROM pages))
WHERE surt_host_name IS NOT NULL
