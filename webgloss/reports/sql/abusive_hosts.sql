SELECT threat, surt_host_name, crawl, on_url_feed, on_domain_list
FROM host_index JOIN (
    SELECT 'malware' AS threat, surt_host_name,
           abuse_malware_urls AS on_url_feed, abuse_malware_domains AS on_domain_list
    FROM build_abuse_flags
    UNION ALL
    SELECT 'phishing', surt_host_name, abuse_phishing_urls, abuse_phishing_domains
    FROM build_abuse_flags
) USING (surt_host_name)
WHERE crawl = 'CRAWL-2021-49' AND (on_url_feed OR on_domain_list)
