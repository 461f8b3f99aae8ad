SELECT app_id, version_name, version_code, apk_sha256, list(DISTINCT relative_path ORDER BY relative_path) AS paths
FROM corpus_files
WHERE content_mode = 'text'
  AND contains(lower(content_text), 'privacy') AND contains(lower(content_text), 'consent')
GROUP BY ALL
