-- The text without Unicode white space at its end.
regexp_replace($1, '[\s\pZ\x0b\x85]+$', '')
