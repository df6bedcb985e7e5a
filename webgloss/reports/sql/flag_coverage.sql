SELECT flag, count(surt_host_name) AS hosts,
       count(*) FILTER (surt_host_name IN (SELECT surt_host_name FROM host_index)) AS crawled_hosts
FROM (
    SELECT unnest([
        'abuse_cryptojacking_domains', 'abuse_ddos_domains', 'abuse_malware_domains',
        'abuse_malware_urls', 'abuse_phishing_domains', 'abuse_phishing_urls', 'wiki_spam',
        'wiki_shortener', 'in_registry', 'in_ranking', 'wiki_generally_reliable',
        'wiki_no_consensus', 'wiki_generally_unreliable', 'wiki_deprecated', 'wiki_blacklisted'
    ]) AS flag
)
LEFT JOIN host_flags USING (flag)
GROUP BY flag
