SELECT lookup_key, surt_host_name, crawl, popularity_rank
FROM hosts_under_example_prefixes LEFT JOIN popularity_ranks USING (url_host_registered_domain)
