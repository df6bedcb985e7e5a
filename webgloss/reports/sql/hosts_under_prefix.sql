SELECT lookup_key, surt_host_name, crawl, hcrank10, webgraph_outdegree, webgraph_indegree
FROM hosts_under_example_prefixes LEFT JOIN link_degrees USING (surt_host_name, crawl)
