SELECT app_id, version_name, version_code, apk_sha256, origin,
       count(*) FILTER (content_mode = 'text') AS text_rows, count(*) FILTER (content_mode = 'blob') AS blob_rows
FROM (
    SELECT *, 'kept' AS origin FROM corpus_files ANTI JOIN ingested USING (app_id)
    UNION ALL BY NAME
    SELECT *, 'written' AS origin FROM ingested
)
GROUP BY ALL
