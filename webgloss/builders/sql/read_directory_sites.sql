SELECT line_id, f[1] AS url, f[2] AS title, f[3] AS description,
       TRY_CAST(f[4] AS BIGINT) AS category_id
FROM (
    SELECT line_id, [nullif(it, '') FOR it IN string_split(line, chr(9))] AS f
    FROM directory_lines
    WHERE ends_with(file_name, '-c.tsv') AND line <> ''
)
WHERE f[4] IS NULL OR (is_integer(f[4]) AND category_id IS NOT NULL)
