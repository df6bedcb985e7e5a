SELECT line_id, surt_host_name, crawl, hcrank10, webgraph_outdegree, webgraph_indegree
FROM normalise_lookups
JOIN host_index ON surt_host_name = lookup_key AND url_host_tld = tld
LEFT JOIN link_degrees USING (surt_host_name, crawl)
