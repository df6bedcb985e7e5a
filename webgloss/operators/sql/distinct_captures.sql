SELECT DISTINCT *, split_part(url_surtkey, ')', 1) AS surt_host_name FROM url_index
