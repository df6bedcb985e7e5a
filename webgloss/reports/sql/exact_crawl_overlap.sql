WITH urls AS (
    SELECT DISTINCT crawl, url_surtkey FROM url_index WHERE subset = 'warc'
), sizes AS (
    SELECT crawl, count(*) AS n FROM urls GROUP BY crawl
), shared AS (
    SELECT a.crawl AS crawl_a, b.crawl AS crawl_b, count(*) AS n
    FROM urls AS a JOIN urls AS b USING (url_surtkey)
    GROUP BY ALL
)
SELECT a.crawl AS crawl_a, b.crawl AS crawl_b, a.n AS urls_a, b.n AS urls_b,
       coalesce(shared.n / (a.n + b.n - shared.n), 0) AS jaccard
FROM sizes AS a
JOIN sizes AS b ON a.crawl < b.crawl
LEFT JOIN shared ON shared.crawl_a = a.crawl AND shared.crawl_b = b.crawl
