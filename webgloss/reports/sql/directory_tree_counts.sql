SELECT array_to_string(segments[:depth], '/') AS category, depth, count(*) AS entries,
       count(DISTINCT surt_host_name) AS hosts,
       count(DISTINCT surt_host_name) FILTER (surt_host_name IN (
           SELECT surt_host_name FROM host_index WHERE crawl = (SELECT max(crawl) FROM host_index)
       )) AS crawled_hosts
FROM (
    SELECT *, generate_subscripts(segments, 1)::INTEGER AS depth
    FROM (SELECT surt_host_name, string_split(category, '/') AS segments FROM build_directory)
)
GROUP BY ALL
