-- The path, or "/" if it is empty, and the query.
regexp_replace(
    regexp_extract(regexp_replace($1, '(?s)^.*?://', ''), '^[^/?#]*([^#]*)', 1), '^/?', '/'
)
