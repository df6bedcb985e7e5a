SELECT wiki, category, title AS child,
       wiki = 'en' AND title IN (
           SELECT setting_name FROM builder_settings WHERE setting_kind = 'skip'
       ) AS is_skipped
FROM extract_category_members
WHERE ns = 14
