SELECT surt_host_name, crawl, domain, wiki_lang, source_name
FROM host_index JOIN build_source_lists_intl USING (surt_host_name)
