SELECT host_key(domain) AS surt_host_name, domain,
       bool_or(list_name = 'spam_patterns') AS wiki_spam,
       bool_or(list_name = 'shortener_patterns') AS wiki_shortener
FROM (SELECT list_name, unnest(domains) AS domain FROM expand_blocklist_patterns)
GROUP BY domain
