SELECT url_surtkey, crawl, fetch_time, warc_filename, surt_host_name, category, webgraph_indegree,
       topic_education
FROM url_index
JOIN build_directory USING (url_surtkey)
LEFT JOIN link_degrees USING (surt_host_name, crawl)
LEFT JOIN capture_scores USING (url_surtkey, crawl, fetch_time)
WHERE subset = 'warc'
