SELECT * REPLACE (lower(extension) AS extension),
       coalesce(octet_length(content_blob), 0) + coalesce(strlen(content_text), 0) AS size
FROM (SELECT DISTINCT * FROM corpus_files)
