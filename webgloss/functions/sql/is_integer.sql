-- Whether the text is ASCII digits with an optional sign.
regexp_full_match($1, '[+-]?[0-9]+')
