SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS category_id, f[2] AS category_path,
       TRY_CAST(f[3] AS INTEGER) AS site_count, f[4] AS description, f[5] AS geo1, f[6] AS geo2,
       CASE WHEN starts_with(f[2], 'World/') THEN coalesce(setting_value, split_part(f[2], '/', 2))
            ELSE 'en' END AS lang
FROM (
    SELECT line_id, [nullif(it, '') FOR it IN string_split(line, chr(9))] AS f
    FROM directory_lines
    WHERE ends_with(file_name, '-s.tsv') AND line <> ''
)
LEFT JOIN builder_settings ON setting_kind = 'language' AND setting_name = split_part(f[2], '/', 2)
WHERE (f[1] IS NULL OR (is_integer(f[1]) AND category_id IS NOT NULL))
  AND (f[3] IS NULL OR (is_integer(f[3]) AND site_count IS NOT NULL))
