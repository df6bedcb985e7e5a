-- The labels of a host in reverse order and its unusual port; null if a label is not allowed.
list_transform(
    [regexp_replace(trim(host_name($1), '.'), '(?s)^www\.(.*\..*)$', '\1')],
    lambda bare: CASE
        WHEN regexp_full_match(bare || '.', '(([a-z0-9_-]|[^\x00-\x7f])+\.)+')
        THEN array_to_string(list_reverse(string_split(bare, '.')), ',')
    END
)[1] || regexp_replace(regexp_extract($1, ':[0-9]+$'), '^:(80|443)$', '')
