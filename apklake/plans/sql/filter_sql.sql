SELECT app_id, version_name, version_code, apk_sha256,
       count(*) AS row_count, list(DISTINCT relative_path ORDER BY relative_path) AS paths
FROM corpus_files
WHERE (content_mode = 'blob' AND extension IN ('so', 'gz'))
   OR (relative_path LIKE '/assets/%' AND version_name NOT LIKE '%beta%')
GROUP BY ALL
