WITH annotation_rows AS (
    SELECT 'link_degrees' AS annotation, crawl, surt_host_name AS key, it::VARCHAR AS whole_row
    FROM link_degrees AS it
    UNION ALL SELECT 'topic_scores', crawl, surt_host_name, it::VARCHAR FROM topic_scores AS it
    UNION ALL
    SELECT 'capture_scores', crawl, fetch_time || '|' || url_surtkey, it::VARCHAR
    FROM capture_scores AS it
), index_rows AS (
    SELECT unnest(['link_degrees', 'topic_scores']) AS annotation, crawl, surt_host_name AS key
    FROM host_index
    UNION ALL SELECT 'capture_scores', crawl, fetch_time || '|' || url_surtkey FROM url_index
)
SELECT annotation, crawl, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS distinct_keys, count(key) FILTER (n > 1) AS repeated_keys,
       count(key) FILTER (variants > 1) AS conflicting_keys,
       count(key) FILTER (in_index IS NULL) AS orphan_keys,
       coalesce(sum(in_index * (n - 1)), 0)::BIGINT AS added_rows
FROM (
    SELECT annotation, crawl, key, count(*) AS n, count(DISTINCT whole_row) AS variants
    FROM annotation_rows
    GROUP BY ALL
)
LEFT JOIN (SELECT *, count(*) AS in_index FROM index_rows GROUP BY ALL) USING (annotation, crawl, key)
GROUP BY annotation, crawl
