SELECT lookup_key, row_number() OVER (
           PARTITION BY lookup_key
           ORDER BY hcrank10 DESC NULLS LAST, surt_host_name, crawl,
                    webgraph_outdegree NULLS LAST, webgraph_indegree NULLS LAST
       )::INTEGER AS place,
       surt_host_name, crawl, hcrank10, webgraph_outdegree, webgraph_indegree
FROM (SELECT DISTINCT lookup_key, tld FROM normalise_lookups)
JOIN host_index ON url_host_tld = tld AND starts_with(surt_host_name, lookup_key)
LEFT JOIN link_degrees USING (surt_host_name, crawl)
QUALIFY place <= 100
