SELECT surt_host_name, crawl, university_name, country, is_university, in_registry
FROM host_index LEFT JOIN build_universities USING (surt_host_name)
WHERE surt_host_name IN ('example,quillnest', 'xa,ac,tarnwick')
  AND url_host_tld = split_part(surt_host_name, ',', 1)
