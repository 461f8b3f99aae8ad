SELECT app_id, version_name, version_code, apk_sha256, origin,
       count(*) FILTER (content_mode = 'text') AS text_rows, count(*) FILTER (content_mode = 'blob') AS blob_rows
FROM (
    SELECT *, 'stored' AS origin FROM corpus_files
    UNION ALL BY NAME
    SELECT *, 'appended' AS origin FROM ingested ANTI JOIN corpus_files USING (app_id, apk_sha256)
)
GROUP BY ALL
