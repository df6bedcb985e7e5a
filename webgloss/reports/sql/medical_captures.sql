SELECT url_surtkey, crawl, fetch_time, warc_filename,
       topic_technology, topic_science, topic_education, topic_medical
FROM url_index JOIN capture_scores USING (url_surtkey, crawl, fetch_time)
WHERE topic_medical > 0.5
