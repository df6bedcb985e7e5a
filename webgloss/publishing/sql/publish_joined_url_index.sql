SELECT url_index.*, popularity_rank, webgraph_indegree, topic_science
FROM url_index
LEFT JOIN popularity_ranks USING (url_host_registered_domain)
LEFT JOIN capture_scores USING (url_surtkey, crawl, fetch_time)
LEFT JOIN link_degrees
    ON surt_host_name = split_part(url_surtkey, ')', 1) AND link_degrees.crawl = url_index.crawl
