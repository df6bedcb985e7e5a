SELECT surt_host_name, domain, list_sort(list_distinct(flatten(list(categories)))) AS categories
FROM build_url_tags
GROUP BY ALL
