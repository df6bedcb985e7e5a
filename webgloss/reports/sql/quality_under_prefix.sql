SELECT lookup_key, surt_host_name, crawl, quality_pages, quality_avg_score, quality_max_score
FROM hosts_under_example_prefixes LEFT JOIN build_quality_scores USING (surt_host_name)
