SELECT DISTINCT surt_host_name, domain, lang, category
FROM host_index JOIN build_directory USING (surt_host_name)
WHERE regexp_matches(category, 'Cooking|Kochen|Cuisine|Cucina|料理')
