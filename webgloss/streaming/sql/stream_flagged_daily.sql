SELECT crawl, fetch_time::DATE AS fetch_day, count(*) AS captures,
       count(*) FILTER (listed) AS flagged_captures,
       coalesce(sum(warc_record_length) FILTER (listed), 0)::BIGINT AS flagged_bytes
FROM (
    SELECT *, surt_host_name IN (SELECT surt_host_name FROM build_abuse_flags) AS listed
    FROM distinct_captures
)
GROUP BY ALL
