-- Every row that a preview of the directory join may show.
SELECT host_index.*, domain, lang, category
FROM host_index JOIN build_directory USING (surt_host_name)
