WITH terms AS (
    SELECT *, NOT contains(term, '.') AND NOT contains(term, '/') AS is_key,
           CASE WHEN ends_with(term, ',*') THEN term[:-2] ELSE term END AS given,
           starts_with(authority(term), '*.') AS is_wildcard,
           CASE WHEN is_wildcard THEN authority(term)[3:] ELSE authority(term) END AS host
    FROM (SELECT line_id, trimmed_end(line) AS term FROM list_lines WHERE list_name = 'lookup_terms')
    WHERE term <> ''
), judged AS (
    SELECT *, CASE
        WHEN is_key THEN CASE WHEN contains(given, '*') OR contains(given, ',,') THEN 'invalid' END
        WHEN host_key(host) IS NULL THEN 'invalid'
        WHEN path_and_query(term) <> '/' THEN 'has_path'
    END AS problem
    FROM terms
), keyed AS (
    SELECT *, CASE
        WHEN problem IS NOT NULL THEN NULL
        WHEN is_key THEN given || CASE WHEN contains(given, ',') THEN '' ELSE ',' END
        ELSE host_key(host) || CASE WHEN is_wildcard THEN ',' ELSE '' END
    END AS lookup_key
    FROM judged
)
SELECT line_id, term, lookup_key, split_part(lookup_key, ',', 1) AS tld, problem
FROM keyed
