SELECT surt_host_name, crawl, url, wiki_deprecated, wiki_generally_unreliable, wiki_generally_reliable
FROM host_index JOIN build_source_reliability USING (surt_host_name)
WHERE list_contains(wiki_lists, 'regional')
