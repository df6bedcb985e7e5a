SELECT warc_filename, warc_record_offset, url_surtkey, crawl, fetch_time, surt_host_name, hcrank10,
       surt_host_name IN (SELECT surt_host_name FROM build_abuse_flags) AS abuse_listed
FROM distinct_captures LEFT JOIN host_index USING (surt_host_name, crawl)
