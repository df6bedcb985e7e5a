SELECT edition, surt_host_name, crawl, sites.* EXCLUDE (edition, surt_host_name, domain)
FROM host_index JOIN (
    SELECT 'intl' AS edition, * FROM build_site_categories_intl
    UNION ALL BY NAME
    SELECT 'en' AS edition, * FROM build_site_categories
) AS sites USING (surt_host_name)
