-- The hosts of all four kinds of website-type annotation.
WITH articles AS (
    SELECT unnest(['en', 'deep']) AS kind, wiki, title, topic
    FROM curated_categories JOIN category_articles USING (wiki, category)
    UNION
    SELECT 'deep', wiki, title, topic
    FROM walk_topic_tree JOIN category_articles USING (category)
    WHERE wiki = 'en'
    UNION
    SELECT 'intl', wiki, title, topic
    FROM translate_categories JOIN category_articles USING (wiki, category)
    WHERE curated
    UNION
    SELECT 'intl_deep', wiki, title, topic FROM walk_category_closure
)
SELECT kind, surt_host_name, first(domain ORDER BY wiki, title, claim_pos, url) AS domain,
       string_agg(DISTINCT wiki, ';' ORDER BY wiki) AS wiki_langs,
       first(title ORDER BY wiki, title) AS wiki_article,
       string_agg(DISTINCT topic, ';' ORDER BY topic) AS categories,
       bool_or(topic = 'denialist') AS wiki_cat_denialist,
       bool_or(topic = 'disinformation') AS wiki_cat_disinformation,
       bool_or(topic = 'extremist') AS wiki_cat_extremist,
       bool_or(topic = 'fact_checking') AS wiki_cat_fact_checking,
       bool_or(topic = 'fake_news') AS wiki_cat_fake_news,
       bool_or(topic = 'satirical') AS wiki_cat_satirical
FROM articles JOIN resolve_official_sites USING (wiki, title)
WHERE surt_host_name IS NOT NULL
GROUP BY kind, surt_host_name
