SELECT surt_host_name, crawl, wiki_spam, hcrank10, webgraph_outdegree, webgraph_indegree
FROM host_index
JOIN link_degrees USING (surt_host_name, crawl)
JOIN build_spam_flags USING (surt_host_name)
WHERE crawl = 'CRAWL-2024-33' AND hcrank10 > 5 AND wiki_spam
