SELECT argument, url_host_registered_domain, crawl, count(DISTINCT url_surtkey) AS urls,
       max(topic_science) AS best_science
FROM url_index
JOIN (SELECT *, unnest(['0.5', '0.8']) AS argument FROM capture_scores)
    USING (url_surtkey, crawl, fetch_time)
WHERE subset = 'warc' AND topic_science > argument::DOUBLE AND url_host_registered_domain IS NOT NULL
GROUP BY ALL
