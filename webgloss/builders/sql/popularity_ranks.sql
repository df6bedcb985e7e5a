SELECT domain AS url_host_registered_domain,
       TRY_CAST(field_values[1] AS INTEGER) AS popularity_rank
FROM read_external_lists
WHERE list_name = 'popularity' AND problem IS NULL
