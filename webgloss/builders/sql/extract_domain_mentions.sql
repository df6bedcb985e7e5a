SELECT page_ord, 'short' AS mention_kind, unnest(short_mentions(wikitext)) AS mention
FROM wiki_pages
UNION
SELECT page_ord, 'long', unnest(long_mentions(wikitext)) FROM wiki_pages
