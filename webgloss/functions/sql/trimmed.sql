-- The text without Unicode white space at its ends.
regexp_replace($1, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')
