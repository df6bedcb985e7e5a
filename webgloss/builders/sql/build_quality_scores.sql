SELECT host_key(domain) AS surt_host_name, *
FROM (
    SELECT split_part(metadata.url[strpos(metadata.url, '://') + 3:], '/', 1) AS domain,
           count(*)::INTEGER AS quality_pages,
           (sign(sum(score)) * ((200 * abs(sum(score)) + count(score))
               // nullif(2 * count(score), 0)) / 100)::FLOAT AS quality_avg_score,
           max(score) AS quality_max_score,
           round(favg(metadata.language_score), 3)::FLOAT AS quality_avg_lang_score
    FROM scored_pages
    WHERE contains(metadata.url, '://')
    GROUP BY domain
)
WHERE surt_host_name IS NOT NULL
