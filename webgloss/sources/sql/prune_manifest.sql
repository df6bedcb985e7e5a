SELECT row_number() OVER (ORDER BY file_path)::INTEGER AS file_no, file_path,
       [it[7:] FOR it IN string_split(file_path, '/')[:-2] IF it LIKE 'crawl=%'][1] AS crawl,
       [it[8:] FOR it IN string_split(file_path, '/')[:-2] IF it LIKE 'subset=%'][1] AS subset
FROM (SELECT trimmed_end(line) AS file_path FROM list_lines WHERE list_name = 'index_manifest')
WHERE contains(file_path, 'CRAWL-2024') OR contains(file_path, 'CRAWL-2025')
QUALIFY file_no <= 100
