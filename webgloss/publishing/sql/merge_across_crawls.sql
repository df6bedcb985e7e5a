SELECT *, unnest((SELECT list(DISTINCT crawl) FROM host_index)) AS crawl FROM build_quality_scores
