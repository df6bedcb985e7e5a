WITH lists AS (SELECT list_name AS name, domain, field_values AS f FROM read_external_lists)
SELECT * FROM (
    SELECT hosts.*, popularity_rank,
           b.f[1]::BIGINT AS backlinks_global_rank, b.f[2]::BIGINT AS backlinks_tld_rank,
           b.f[5]::BIGINT AS backlinks_ref_subnets, b.f[6]::BIGINT AS backlinks_ref_ips,
           g.f[2] AS gov_domain_type, g.f[3] AS gov_organization_name, g.f[4] AS gov_city,
           g.f[5] AS gov_state, s.f[2] AS federal_agency, s.f[3] AS federal_level,
           c.domain AS fact_checker_domain,
           m.f[2] AS misinfo_label, m.f[3] AS misinfo_source, m.f[4] AS misinfo_type
    FROM host_index AS hosts
    JOIN popularity_ranks USING (url_host_registered_domain)
    LEFT JOIN lists AS b ON b.name = 'backlinks' AND b.domain = url_host_registered_domain
    LEFT JOIN lists AS g ON g.name = 'gov_registry' AND g.domain = url_host_registered_domain
    LEFT JOIN lists AS s ON s.name = 'federal_sites' AND s.domain = url_host_registered_domain
    LEFT JOIN lists AS c ON c.name = 'fact_checkers' AND c.domain = url_host_registered_domain
    LEFT JOIN lists AS m ON m.name = 'misinformation' AND m.domain = url_host_registered_domain
    WHERE crawl = 'CRAWL-2023-23' AND popularity_rank > 0
)
ORDER BY popularity_rank DESC, COLUMNS(*)
LIMIT 10000
