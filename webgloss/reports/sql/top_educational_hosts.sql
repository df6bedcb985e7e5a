SELECT surt_host_name, crawl, quality_pages, quality_avg_score, quality_max_score,
       quality_avg_lang_score
FROM host_index JOIN build_quality_scores USING (surt_host_name)
WHERE quality_avg_score IS NOT NULL
ORDER BY quality_avg_score DESC, 1, 2, 3, 5, 6
LIMIT 1000
