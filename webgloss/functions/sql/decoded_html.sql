-- Text with numeric and the commonest named HTML entities decoded.
list_aggregate(list_transform(
    regexp_extract_all($1, '(?s)&#?\w+;|.|^$'),
    lambda piece: CASE
        WHEN piece ILIKE '&#x%;' THEN chr(('0' || piece[3:-2])::INTEGER)
        WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INTEGER)
        ELSE coalesce(MAP {
            '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
            '&nbsp;': chr(160), '&ndash;': '–', '&eacute;': 'é', '&Eacute;': 'É'
        }[piece], piece)
    END
), 'string_agg', '')
