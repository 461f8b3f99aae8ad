SELECT app_id, version_name, version_code, apk_sha256,
       count(*) FILTER (content_mode = 'text') AS text_rows,
       count(*) FILTER (content_mode = 'text' AND lower(extension) = 'smali') AS code_rows
FROM corpus_files
GROUP BY ALL
