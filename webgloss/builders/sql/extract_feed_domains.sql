WITH urls AS (
    SELECT list_name, CASE list_name WHEN 'malware_urls' THEN f[3] ELSE f[2] END AS url
    FROM (SELECT *, csv_fields(line) AS f FROM list_lines WHERE ends_with(list_name, '_urls'))
    WHERE (list_name = 'malware_urls' AND NOT starts_with(coalesce(f[1], ''), '#'))
       OR (list_name = 'phishing_urls' AND line_no <> 1)
)
SELECT list_name AS feed, trim(host_name(host), '.') AS domain
FROM (SELECT list_name, authority(url) AS host FROM urls WHERE contains(url, '://'))
WHERE domain <> ''
UNION
SELECT list_name, trim(lower(trimmed(line)), '.') AS domain
FROM list_lines
WHERE list_name IN ('malware_domains', 'phishing_domains', 'ddos_domains', 'cryptojacking_domains')
  AND NOT starts_with(trimmed(line), '#') AND contains(domain, '.')
