SELECT page_ord, without_markup(wikitext) AS plain_text FROM wiki_pages
