SELECT surt_host_name, crawl, hcrank10, webgraph_outdegree, webgraph_indegree
FROM host_index LEFT JOIN link_degrees USING (surt_host_name, crawl)
WHERE surt_host_name IN ('example,quillnest', 'xa,ac,tarnwick', 'test,www')
  AND url_host_tld = split_part(surt_host_name, ',', 1)
