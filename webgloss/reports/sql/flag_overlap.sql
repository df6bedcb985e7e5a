WITH shared AS (
    SELECT a.flag AS flag_a, b.flag AS flag_b, count(*) AS n
    FROM host_flags AS a JOIN host_flags AS b USING (surt_host_name)
    GROUP BY ALL
)
SELECT a.flag AS flag_a, b.flag AS flag_b, coalesce(n, 0) AS hosts_both,
       a.hosts + b.hosts - hosts_both AS hosts_either
FROM flag_coverage AS a
JOIN flag_coverage AS b ON a.flag <= b.flag
LEFT JOIN shared ON shared.flag_a = a.flag AND shared.flag_b = b.flag
