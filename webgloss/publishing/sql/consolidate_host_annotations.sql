WITH hosts AS (
    SELECT DISTINCT surt_host_name FROM annotated_host_keys
    WHERE annotation NOT IN ('url_tags', 'site_categories_intl', 'source_lists_intl')
      AND surt_host_name <> ''
), quality AS (
    SELECT surt_host_name, count(*) AS quality_pages,
           (sign(sum(score)) * ((200 * abs(sum(score)) + count(score))
               // nullif(2 * count(score), 0)) / 100)::FLOAT AS quality_avg_score,
           max(score) AS quality_max_score,
           round(favg(metadata.language_score), 3)::FLOAT AS quality_avg_lang_score
    FROM scored_pages
    JOIN build_quality_scores
      ON domain = split_part(metadata.url[strpos(metadata.url, '://') + 3:], '/', 1)
    WHERE contains(metadata.url, '://')
    GROUP BY surt_host_name
), flagged AS (
    SELECT surt_host_name, list(flag ORDER BY flag) AS flags FROM host_flags GROUP BY ALL
), tagged AS (
    SELECT surt_host_name, list_sort(list_distinct(flatten(list(categories)))) AS tags
    FROM build_host_tags GROUP BY ALL
), listed AS (
    SELECT surt_host_name, list(DISTINCT category ORDER BY category) AS categories
    FROM build_directory GROUP BY ALL
), best_universities AS (
    SELECT * FROM build_universities
    QUALIFY row_number() OVER (PARTITION BY surt_host_name ORDER BY world_rank, domain) = 1
)
SELECT surt_host_name, quality_pages, quality_avg_score, quality_max_score, quality_avg_lang_score,
       coalesce(flags, []) AS flags, coalesce(tags, []) AS tags,
       coalesce(categories, []) AS directory_categories, university_name, country, world_rank
FROM hosts
LEFT JOIN quality USING (surt_host_name)
LEFT JOIN flagged USING (surt_host_name)
LEFT JOIN tagged USING (surt_host_name)
LEFT JOIN listed USING (surt_host_name)
LEFT JOIN best_universities USING (surt_host_name)
