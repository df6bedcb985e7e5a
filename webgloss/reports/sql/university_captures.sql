SELECT url_surtkey, url_host_registered_domain, crawl, fetch_time, warc_filename,
       university_name, country
FROM url_index JOIN build_universities ON domain = url_host_registered_domain
WHERE subset = 'warc'
