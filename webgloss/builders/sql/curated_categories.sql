SELECT setting_name AS topic, 'en' AS wiki, setting_value AS category
FROM builder_settings
WHERE setting_kind = 'curated'
