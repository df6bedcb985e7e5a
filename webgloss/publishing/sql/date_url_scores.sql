WITH scores AS (
    SELECT host_key(host) || ')' || path_and_query(url) AS url_surtkey, score_dump, score
    FROM (
        SELECT metadata.url, authority(metadata.url) AS host, metadata.dump AS score_dump, score
        FROM scored_pages
    )
    WHERE score IS NOT NULL
)
SELECT warc_filename, warc_record_offset, url_surtkey, crawl, fetch_time, score_dump, score
FROM url_index JOIN scores USING (url_surtkey)
WHERE subset = 'warc' AND score_dump <= crawl
QUALIFY row_number() OVER (
    PARTITION BY warc_filename, warc_record_offset ORDER BY score_dump DESC, score DESC
) = 1
