SELECT split_part(category, '/', 1) AS topic, coalesce(crawl, 'ALL') AS crawl,
       count(DISTINCT url_surtkey) AS urls
FROM distinct_captures
JOIN (SELECT DISTINCT surt_host_name, category FROM build_directory) USING (surt_host_name)
WHERE subset = 'warc'
GROUP BY topic, ROLLUP (distinct_captures.crawl)
