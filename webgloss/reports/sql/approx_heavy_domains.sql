SELECT crawl, url_host_registered_domain, count(*) AS domain_rows,
       (sum(count(*)) OVER (PARTITION BY crawl))::BIGINT AS crawl_rows
FROM url_index
WHERE url_host_registered_domain IS NOT NULL
GROUP BY crawl, url_host_registered_domain
QUALIFY domain_rows * 200 >= crawl_rows
