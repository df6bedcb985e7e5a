SELECT surt_host_name, crawl, webgraph_outdegree, webgraph_indegree,
       min(crawl) OVER (PARTITION BY surt_host_name) AS first_crawl
FROM link_degrees
WHERE surt_host_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY surt_host_name
    ORDER BY crawl DESC, webgraph_indegree DESC NULLS LAST, webgraph_outdegree DESC NULLS LAST
) = 1
