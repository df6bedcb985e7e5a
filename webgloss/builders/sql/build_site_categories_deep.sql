SELECT surt_host_name, domain, wiki_article, categories FROM categorised_sites WHERE kind = 'deep'
