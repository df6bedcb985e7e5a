WITH listed AS (
    SELECT host_key(domain) AS listed_key, list(DISTINCT feed ORDER BY feed) AS feeds
    FROM extract_feed_domains
    GROUP BY listed_key
), candidates AS (
    SELECT *, unnest(range(len(labels)))::INTEGER AS levels_up
    FROM (SELECT *, string_split(surt_host_name, ',') AS labels FROM host_index)
)
SELECT surt_host_name, crawl, listed_key, levels_up, feeds
FROM candidates JOIN listed ON listed_key = array_to_string(labels[:len(labels) - levels_up], ',')
WHERE levels_up = 0 OR len(labels) - levels_up >= len(string_split(url_host_registered_domain, '.'))
QUALIFY levels_up = min(levels_up) OVER (PARTITION BY surt_host_name, crawl)
