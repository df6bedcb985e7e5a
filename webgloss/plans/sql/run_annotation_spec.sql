SELECT crawl AS argument, host_index.*, webgraph_outdegree, webgraph_indegree,
       topic_science AS t_topic_science, in_corpus AS t_in_corpus
FROM host_index
LEFT JOIN link_degrees USING (surt_host_name, crawl)
JOIN topic_scores USING (surt_host_name, crawl)
WHERE crawl IN ('CRAWL-2023-23', 'CRAWL-2024-33')
