WITH patterns AS (
    SELECT line_id, list_name, trimmed(uncommented) AS pattern, replace(pattern, '\b', '') AS bare
    FROM (SELECT *, split_part(line, '#', 1) AS uncommented FROM list_lines)
    WHERE list_name IN ('spam_patterns', 'shortener_patterns') AND pattern <> ''
), parts AS (
    SELECT *, regexp_extract_all(
        bare, '(?:[\pL\pN_-]|\\[-.]|\((?:\?:)?(?:[\pL\pN_|-]|\\[-.])*\))\??'
    ) AS parts
    FROM patterns
), choices AS (
    SELECT *, coalesce(array_to_string(parts, ''), '') = bare AS is_finite, [
        string_split(regexp_replace(part, '[()?:\\]', '', 'g'), '|')
            || CASE WHEN ends_with(part, '?') THEN [''] ELSE [] END
        FOR part IN parts
    ] AS choices
    FROM parts
), matched AS (
    SELECT *, CASE WHEN is_finite THEN list_reduce(
        [['']] || choices,
        lambda heads, tails: flatten([[head || tail FOR tail IN tails] FOR head IN heads])
    ) ELSE [] END AS strings
    FROM choices
)
SELECT *, len(domains) = 0 AS rejected
FROM (
    SELECT line_id, list_name, pattern, list_sort(list_distinct([
        lower(it) FOR it IN strings IF contains(it, '.') AND host_key(it) IS NOT NULL
    ])) AS domains
    FROM matched
)
