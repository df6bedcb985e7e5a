SELECT host_key(domain) AS surt_host_name,
       host_key(host) || ')' || path_and_query(url) AS url_surtkey, domain, lang, category
FROM (
    SELECT DISTINCT url, authority(url) AS host, split_part(url, '/', 3) AS domain, lang,
           category_path AS category
    FROM read_directory_sites JOIN read_directory_categories USING (category_id)
    WHERE category_path IS NOT NULL AND (url LIKE 'http://%' OR url LIKE 'https://%')
)
WHERE contains(domain, '.') AND length(domain) BETWEEN 4 AND 253 AND NOT contains(domain, '..')
  AND NOT contains(domain, '@') AND surt_host_name IS NOT NULL
