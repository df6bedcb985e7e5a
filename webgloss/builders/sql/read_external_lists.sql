WITH layouts (list_name, has_header, width, domain_at, numbers_at) AS (
    VALUES ('popularity', false, 2, 2, [1]), ('backlinks', true, 6, 3, [1, 2, 5, 6]),
           ('gov_registry', true, 5, 1, []), ('federal_sites', true, 3, 1, []),
           ('fact_checkers', false, 1, 1, []), ('misinformation', true, 4, 1, [])
), records AS (
    SELECT *, csv_fields(line) AS f
    FROM list_lines JOIN layouts USING (list_name)
    WHERE line <> '' AND NOT (has_header AND line_no = 1)
), checked AS (
    SELECT *, CASE
        WHEN len(f) <> width THEN 'field_count'
        WHEN len([
            n FOR n IN list_select(f, numbers_at)
            IF n IS NOT NULL AND (NOT is_integer(n) OR TRY_CAST(n AS BIGINT) IS NULL
                OR (list_name = 'popularity' AND TRY_CAST(n AS INTEGER) IS NULL))
        ]) > 0 THEN 'bad_number'
    END AS problem
    FROM records
)
SELECT line_id, list_name, CASE WHEN problem IS NULL THEN f[domain_at] END AS domain,
       CASE WHEN problem IS NULL THEN f END AS field_values, problem
FROM checked
