SELECT surt_host_name, crawl, webgraph_indegree AS ld_webgraph_indegree,
       topic_technology AS ts_topic_technology, topic_science AS ts_topic_science,
       topic_education AS ts_topic_education
FROM link_degrees FULL JOIN topic_scores USING (surt_host_name, crawl)
