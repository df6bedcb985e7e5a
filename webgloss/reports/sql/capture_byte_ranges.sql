WITH selected AS (
    SELECT DISTINCT warc_filename, warc_record_offset AS first_byte,
           warc_record_offset + warc_record_length AS end_byte
    FROM url_index JOIN capture_scores USING (url_surtkey, crawl, fetch_time)
    WHERE subset = 'warc' AND warc_record_length > 0 AND topic_medical > 0.5
), gaps AS (
    SELECT *, first_byte > max(end_byte) OVER (
        PARTITION BY warc_filename ORDER BY first_byte
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS follows_gap
    FROM selected
), runs AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY warc_filename ORDER BY first_byte) AS run
    FROM gaps
)
SELECT warc_filename, min(first_byte) AS range_start, max(end_byte) AS range_end, count(*) AS captures
FROM runs
GROUP BY warc_filename, run
