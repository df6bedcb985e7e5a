SELECT annotation, coalesce(sum(n), 0)::BIGINT AS row_count,
       count(*) FILTER (surt_host_name <> '') AS host_keys,
       count(*) FILTER (surt_host_name <> '' AND n > 1) AS repeated_keys,
       coalesce(sum(n) FILTER (surt_host_name = ''), 0)::BIGINT AS hostless_rows
FROM (
    SELECT unnest([
        'directory', 'quality_scores', 'url_tags', 'host_tags', 'abuse_flags', 'universities',
        'site_categories', 'site_categories_intl', 'source_reliability', 'source_lists_intl',
        'spam_flags'
    ]) AS annotation
)
LEFT JOIN (SELECT *, count(*) AS n FROM annotated_host_keys GROUP BY ALL) USING (annotation)
GROUP BY annotation
