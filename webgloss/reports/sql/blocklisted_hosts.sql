SELECT surt_host_name, crawl, wiki_shortener, wiki_spam
FROM host_index JOIN build_spam_flags USING (surt_host_name)
WHERE crawl = 'CRAWL-2021-49'
