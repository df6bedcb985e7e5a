WITH ranking AS (
    SELECT * FROM extract_ranking_links JOIN extract_ranking_profiles ON file_name = href
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY document_id DESC, link_no DESC) = 1
)
SELECT host_key(domain) AS surt_host_name, domain, true AS is_university,
       institution_name IS NOT NULL AS in_registry, href IS NOT NULL AS in_ranking,
       coalesce(country, '') AS country, coalesce(link_name, institution_name) AS university_name,
       world_rank, national_rank, education_rank, employability_rank, faculty_rank, research_rank,
       ranking_score
FROM (SELECT * FROM extract_institutions FULL JOIN ranking USING (domain))
WHERE surt_host_name IS NOT NULL
