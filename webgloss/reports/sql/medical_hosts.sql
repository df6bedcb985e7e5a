SELECT surt_host_name, crawl, hcrank, hcrank10,
       topic_technology, topic_science, topic_education, topic_medical
FROM host_index JOIN topic_scores USING (surt_host_name, crawl)
WHERE crawl = 'CRAWL-2021-49' AND topic_medical > 0.5
