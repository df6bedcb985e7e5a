SELECT surt_host_name, first(domain ORDER BY page_ord, entry_no) AS domain, wiki_lang,
       first(wiki_page ORDER BY page_ord, entry_no) AS wiki_page,
       list_reduce(
           list(source_name ORDER BY page_ord, entry_no),
           lambda text, name: CASE WHEN contains(text, name) THEN text ELSE text || '; ' || name END
       ) AS source_name
FROM (
    SELECT *, host_key(domain) AS surt_host_name
    FROM (SELECT * FROM extract_template_entries UNION ALL SELECT * FROM extract_section_domains)
) JOIN wiki_pages USING (page_ord)
WHERE surt_host_name IS NOT NULL
GROUP BY surt_host_name, wiki_lang
