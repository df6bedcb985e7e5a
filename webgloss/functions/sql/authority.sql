-- What follows the scheme of a URL, up to its path, query or fragment.
regexp_extract(regexp_replace($1, '(?s)^.*?://', ''), '^[^/?#]*')
