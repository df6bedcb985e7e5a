WITH latest AS (
    SELECT file_name, regexp_extract_all(body, '(?is)<tr\b.*?</tr>') AS table_rows
    FROM source_documents
    WHERE doc_kind = 'ranking_profile' AND body <> ''
    QUALIFY document_id = max(document_id) OVER (PARTITION BY file_name)
), cells AS (
    SELECT file_name, place, [
        regexp_replace(cell, '<[^>]*>', '', 'g')
        FOR cell IN regexp_extract_all(table_row, '(?is)<td\b[^>]*>(.*?)</td>', 1)
    ] AS encoded
    FROM (
        SELECT file_name, unnest(table_rows) AS table_row, generate_subscripts(table_rows, 1) AS place
        FROM latest
    )
), fields AS (
    SELECT file_name, trimmed(texts[1]) AS label, trimmed(texts[2]) AS content,
           replace(regexp_extract(content, '^[^\s\pZ\x0b\x85]*'), ',', '') AS word,
           CASE WHEN regexp_full_match(word, '[0-9]+') THEN TRY_CAST(word AS BIGINT) END AS number
    FROM (SELECT *, [decoded_html(cell) FOR cell IN encoded] AS texts FROM cells)
    WHERE len(texts) = 2
    QUALIFY place = max(place) OVER (PARTITION BY file_name, label)
)
SELECT file_name, max(lower(content)) FILTER (label = 'Domain') AS domain,
       max(number) FILTER (label = 'World Rank') AS world_rank,
       max(number) FILTER (label = 'National Rank') AS national_rank,
       max(number) FILTER (label = 'Education Rank') AS education_rank,
       max(number) FILTER (label = 'Employability Rank') AS employability_rank,
       max(number) FILTER (label = 'Faculty Rank') AS faculty_rank,
       max(number) FILTER (label = 'Research Rank') AS research_rank,
       max(TRY_CAST(word AS DOUBLE))
           FILTER (label = 'Score' AND regexp_full_match(word, '[+-]?[0-9.]+')) AS ranking_score
FROM fields
GROUP BY file_name
HAVING domain <> ''
