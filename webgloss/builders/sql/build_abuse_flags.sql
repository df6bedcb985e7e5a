SELECT host_key(domain) AS surt_host_name, domain,
       bool_or(feed = 'cryptojacking_domains') AS abuse_cryptojacking_domains,
       bool_or(feed = 'ddos_domains') AS abuse_ddos_domains,
       bool_or(feed = 'malware_domains') AS abuse_malware_domains,
       bool_or(feed = 'malware_urls') AS abuse_malware_urls,
       bool_or(feed = 'phishing_domains') AS abuse_phishing_domains,
       bool_or(feed = 'phishing_urls') AS abuse_phishing_urls
FROM extract_feed_domains
WHERE host_key(domain) IS NOT NULL
GROUP BY domain
