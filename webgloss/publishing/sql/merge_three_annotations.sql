SELECT *
FROM build_quality_scores
FULL JOIN (SELECT * RENAME (domain AS domain_1) FROM build_abuse_flags) USING (surt_host_name)
FULL JOIN (SELECT * RENAME (domain AS domain_2) FROM build_spam_flags) USING (surt_host_name)
