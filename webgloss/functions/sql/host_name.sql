-- An authority in lower case, without user and port.
regexp_replace(regexp_replace(lower($1), '(?s)^.*@', ''), ':[0-9]+$', '')
