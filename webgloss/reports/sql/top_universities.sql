SELECT surt_host_name, crawl, university_name, country, world_rank, ranking_score
FROM host_index JOIN build_universities USING (surt_host_name)
WHERE crawl = 'CRAWL-2021-49' AND in_ranking AND world_rank IS NOT NULL
ORDER BY world_rank, 1, 2, 3, 4, 6
LIMIT 25
