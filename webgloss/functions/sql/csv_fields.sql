-- The unquoted fields of a CSV record, with null for the empty ones.
list_transform(
    regexp_extract_all($1 || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
    )
)
