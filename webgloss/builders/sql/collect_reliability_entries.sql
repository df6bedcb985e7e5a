SELECT page_ord, entry_no, list_id, wiki_page, source, status, summary, domains
FROM (
    SELECT * FROM extract_rated_rows
    UNION ALL SELECT * FROM extract_table_rows
    UNION ALL SELECT * FROM extract_bullets ANTI JOIN extract_table_rows USING (page_ord)
) JOIN wiki_pages USING (page_ord)
QUALIFY row_number() OVER (PARTITION BY lower(source), list_id ORDER BY page_ord, entry_no) = 1
