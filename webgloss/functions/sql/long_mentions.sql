-- The lower-cased domain-like strings of five characters or more, in order.
[lower(found) FOR found IN regexp_extract_all(
    $1, '(?i)(?:https?://)?(?:www\.)?([a-z0-9][-a-z0-9]*(?:\.[a-z0-9][-a-z0-9]*)+)', 1
) IF length(found) >= 5]
