-- The sorted distinct domain-like strings of two or three labels.
list_sort(list_distinct(regexp_extract_all(
    $1, '(?i)(?:https?://)?(?:www\.)?([a-z0-9][-a-z0-9]*\.[a-z]{2,}(?:\.[a-z]{2,})?)', 1
)))
