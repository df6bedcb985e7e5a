WITH crawls AS (
    SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS previous_crawl
    FROM (SELECT DISTINCT crawl FROM host_index)
), indegrees AS (
    SELECT surt_host_name, crawl, max(webgraph_indegree) AS indegree FROM link_degrees GROUP BY ALL
)
SELECT surt_host_name, crawl,
       CASE WHEN lag(crawl) OVER timeline IS NULL THEN 'new'
            WHEN lag(crawl) OVER timeline = previous_crawl THEN 'kept'
            ELSE 'back' END AS host_change,
       lag(crawl) OVER timeline AS last_seen,
       hcrank10 - lag(hcrank10) OVER timeline AS rank_change,
       indegree - lag(indegree) OVER timeline AS indegree_change
FROM host_index JOIN crawls USING (crawl) LEFT JOIN indegrees USING (surt_host_name, crawl)
WINDOW timeline AS (PARTITION BY surt_host_name ORDER BY crawl)
UNION ALL
SELECT earlier.surt_host_name, crawls.crawl, 'gone', earlier.crawl, NULL, NULL
FROM host_index AS earlier
JOIN crawls ON previous_crawl = earlier.crawl
ANTI JOIN host_index AS later
    ON later.surt_host_name = earlier.surt_host_name AND later.crawl = crawls.crawl
