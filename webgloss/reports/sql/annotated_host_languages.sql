WITH counted AS (
    SELECT surt_host_name, crawl,
           coalesce(nullif(split_part(content_languages, ',', 1), ''), 'unknown') AS lang,
           count(selected) AS selected_captures, count(*) AS captures,
           count(*) / sum(count(*)) OVER (PARTITION BY surt_host_name, crawl) AS lang_share
    FROM distinct_captures LEFT JOIN (
        SELECT DISTINCT url_surtkey, crawl, fetch_time, true AS selected
        FROM capture_scores
        WHERE topic_education > 0.5
    ) USING (url_surtkey, crawl, fetch_time)
    WHERE subset = 'warc'
    GROUP BY surt_host_name, crawl, lang
)
SELECT counted.*, hcrank10
FROM counted LEFT JOIN host_index USING (surt_host_name, crawl)
WHERE selected_captures > 0
