SELECT surt_host_name, crawl, popularity_rank
FROM host_index JOIN popularity_ranks USING (url_host_registered_domain)
WHERE popularity_rank IS NOT NULL
ORDER BY popularity_rank, surt_host_name, crawl
LIMIT 100
