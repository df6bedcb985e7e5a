WITH counted AS (
    SELECT *, unnest([
        'directory', 'quality_scores', 'host_tags', 'abuse_flags', 'universities', 'spam_flags'
    ]) AS annotation
    FROM (
        SELECT true AS is_host, surt_host_name, crawl FROM host_index
        UNION ALL SELECT false, surt_host_name, crawl FROM distinct_captures WHERE subset = 'warc'
    )
)
SELECT crawl, annotation, count(*) FILTER (is_host) AS hosts,
       count(covered) FILTER (is_host) AS covered_hosts, covered_hosts / hosts AS host_share,
       count(*) FILTER (NOT is_host) AS captures, count(covered) FILTER (NOT is_host) AS covered_captures
FROM counted
LEFT JOIN (SELECT DISTINCT *, true AS covered FROM annotated_host_keys)
    USING (annotation, surt_host_name)
GROUP BY crawl, annotation
HAVING hosts > 0
