SELECT surt_host_name, domain, wiki_langs, wiki_article, categories
FROM categorised_sites
WHERE kind = 'intl_deep'
