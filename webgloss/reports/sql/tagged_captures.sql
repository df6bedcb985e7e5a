SELECT url_surtkey, url, domain, categories
FROM url_index JOIN build_url_tags ON surt_url_key = url_surtkey
WHERE subset = 'warc'
