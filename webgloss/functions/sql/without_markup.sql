-- Wiki markup reduced to plain text.
trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace($1,
        '''''''?', '', 'g'),
        '\[\[(?:[^|\]]*\|)?([^\]]*)\]\]', '\1', 'g'),
        '\[https?://[^\s\pZ\x0b\x85]+[\s\pZ\x0b\x85]*([^\]]*)\]', '\1', 'g'),
        '(?s)<ref[^>]*>.*?</ref>', '', 'g'),
        '<ref[^/]*/>', '', 'g'),
        '<[^>]+>', '', 'g'),
        '\{\{[^}]*\}\}', '', 'g'),
        '[\s\pZ\x0b\x85]+', ' ', 'g'), ' ')
