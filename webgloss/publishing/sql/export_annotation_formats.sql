SELECT unnest(['csv', 'tsv', 'json']) AS export_format,
       * REPLACE ('[' || array_to_string(categories, ', ') || ']' AS categories)
FROM build_url_tags
