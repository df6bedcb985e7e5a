SELECT * EXCLUDE (in_corpus)
FROM host_index
LEFT JOIN link_degrees USING (surt_host_name, crawl)
LEFT JOIN topic_scores USING (surt_host_name, crawl)
