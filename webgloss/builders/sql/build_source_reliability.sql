WITH hosts AS (
    SELECT host, list(wiki_page ORDER BY page_ord, entry_no) AS titles,
           list(source ORDER BY page_ord, entry_no) AS sources,
           list_sort(list_distinct(list(nullif(status, 'unknown')))) AS statuses,
           list_sort(list_distinct(list(list_id))) AS wiki_lists
    FROM (
        SELECT *, regexp_replace(
            lower(unnest(CASE WHEN len(domains) = 0 THEN [''] ELSE domains END)), '^www\.', ''
        ) AS host
        FROM collect_reliability_entries
    )
    GROUP BY host
)
SELECT CASE WHEN host = '' THEN '' ELSE host_key(host) END AS surt_host_name, host AS host_name,
       CASE WHEN host = '' THEN '' ELSE 'https://' || host END AS url,
       array_to_string(list_filter(titles, lambda it, i: list_position(titles, it) = i), '; ')
           AS wiki_source,
       array_to_string(list_filter(sources, lambda it, i: list_position(sources, it) = i), '; ')
           AS wiki_source_name,
       coalesce(array_to_string(statuses, '; '), '') AS wiki_status,
       list_contains(statuses, 'generally_reliable') AS wiki_generally_reliable,
       list_contains(statuses, 'no_consensus') AS wiki_no_consensus,
       list_contains(statuses, 'generally_unreliable') AS wiki_generally_unreliable,
       list_contains(statuses, 'deprecated') AS wiki_deprecated,
       list_contains(statuses, 'blacklisted') AS wiki_blacklisted, wiki_lists
FROM hosts
