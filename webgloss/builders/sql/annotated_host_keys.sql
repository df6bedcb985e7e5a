-- The host key of every row of every annotation.
SELECT 'directory' AS annotation, surt_host_name FROM build_directory
UNION ALL SELECT 'quality_scores', surt_host_name FROM build_quality_scores
UNION ALL SELECT 'url_tags', surt_host_name FROM build_url_tags
UNION ALL SELECT 'host_tags', surt_host_name FROM build_host_tags
UNION ALL SELECT 'abuse_flags', surt_host_name FROM build_abuse_flags
UNION ALL SELECT 'universities', surt_host_name FROM build_universities
UNION ALL SELECT 'site_categories', surt_host_name FROM build_site_categories
UNION ALL SELECT 'site_categories_intl', surt_host_name FROM build_site_categories_intl
UNION ALL SELECT 'source_reliability', surt_host_name FROM build_source_reliability
UNION ALL SELECT 'source_lists_intl', surt_host_name FROM build_source_lists_intl
UNION ALL SELECT 'spam_flags', surt_host_name FROM build_spam_flags
