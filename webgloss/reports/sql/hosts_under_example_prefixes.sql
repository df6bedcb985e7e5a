SELECT lookup_key, host_index.*
FROM host_index
JOIN (VALUES ('example,quillnest', 'example'), ('xa,ac,', 'xa'), ('zz,', 'zz')) AS asked (lookup_key, tld)
    ON url_host_tld = tld AND starts_with(surt_host_name, lookup_key)
