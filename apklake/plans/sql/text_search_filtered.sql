SELECT app_id, version_name, version_code, apk_sha256, list(DISTINCT relative_path ORDER BY relative_path) AS paths
FROM corpus_files
WHERE content_mode = 'text' AND contains(content_text, 'Privacy') AND contains(content_text, 'https://')
  AND lower(extension) IN ('xml', 'html') AND contains(relative_path, '/assets/')
GROUP BY ALL
