SELECT wiki_lang, count(*) AS hosts FROM build_source_lists_intl GROUP BY wiki_lang
