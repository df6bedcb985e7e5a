SELECT surt_host_name, crawl, university_name, country, in_registry
FROM host_index JOIN build_universities USING (surt_host_name)
WHERE crawl = 'CRAWL-2021-49'
