SELECT surt_host_name, crawl, * EXCLUDE (surt_host_name, crawl)
FROM link_degrees RIGHT JOIN topic_scores USING (surt_host_name, crawl)
