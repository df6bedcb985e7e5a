-- One row for each flag that is true for a host in any row of its annotation.
SELECT DISTINCT surt_host_name, flag
FROM (
    UNPIVOT (
        SELECT * EXCLUDE (domain) FROM build_abuse_flags
        UNION ALL BY NAME SELECT * EXCLUDE (domain) FROM build_spam_flags
        UNION ALL BY NAME SELECT surt_host_name, in_registry, in_ranking FROM build_universities
        UNION ALL BY NAME
        SELECT surt_host_name, wiki_generally_reliable, wiki_no_consensus, wiki_generally_unreliable,
               wiki_deprecated, wiki_blacklisted
        FROM build_source_reliability
    ) ON COLUMNS(* EXCLUDE (surt_host_name)) INTO NAME flag VALUE is_set
)
WHERE is_set AND surt_host_name <> ''
