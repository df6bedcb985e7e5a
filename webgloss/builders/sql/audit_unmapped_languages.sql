SELECT lang, count(DISTINCT category_path) AS categories
FROM read_directory_categories
WHERE length(lang) > 4
GROUP BY lang
