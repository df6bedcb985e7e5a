SELECT surt_host_name, crawl, * EXCLUDE (surt_host_name, crawl, in_corpus, domain)
FROM link_degrees
LEFT JOIN topic_scores USING (surt_host_name, crawl)
LEFT JOIN build_quality_scores USING (surt_host_name)
