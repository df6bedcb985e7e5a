SELECT * EXCLUDE (kind, wiki_langs) FROM categorised_sites WHERE kind = 'en'
