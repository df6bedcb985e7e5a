WITH vouched AS (
    SELECT surt_host_name, 'university' AS label FROM build_universities
    UNION
    SELECT surt_host_name, 'reliable' FROM build_source_reliability WHERE wiki_generally_reliable
), warned AS (
    SELECT surt_host_name, 'abuse' AS label FROM build_abuse_flags
    UNION SELECT surt_host_name, 'spam' FROM build_spam_flags WHERE wiki_spam
    UNION
    SELECT surt_host_name, 'unreliable' FROM build_source_reliability
    WHERE wiki_generally_unreliable OR wiki_deprecated OR wiki_blacklisted
)
SELECT surt_host_name, crawl, hcrank10, vouched_by, warned_by
FROM host_index
JOIN (SELECT surt_host_name, list(label ORDER BY label) AS vouched_by FROM vouched GROUP BY ALL)
    USING (surt_host_name)
JOIN (SELECT surt_host_name, list(label ORDER BY label) AS warned_by FROM warned GROUP BY ALL)
    USING (surt_host_name)
QUALIFY crawl = max(crawl) OVER (PARTITION BY surt_host_name)
