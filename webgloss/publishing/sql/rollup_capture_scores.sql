SELECT url_host_registered_domain, crawl, count(*) AS captures, count(score) AS scored_captures,
       count(*) FILTER (score > 0.5) AS high_captures, avg(score) AS avg_science,
       max(score) AS max_science
FROM (
    SELECT url_host_registered_domain, crawl, warc_filename, warc_record_offset,
           max(topic_science) AS score
    FROM url_index LEFT JOIN capture_scores USING (url_surtkey, crawl, fetch_time)
    WHERE subset = 'warc' AND url_host_registered_domain IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
