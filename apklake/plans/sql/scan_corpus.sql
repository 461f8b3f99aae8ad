SELECT app_id, version_name, version_code, apk_sha256, relative_path, content_mode, file_sha256,
       length(content_text) AS text_length
FROM corpus_files
WHERE content_mode = 'text'
  AND (app_id IN ('com.quorvana.hub', 'com.absent.app') OR app_id LIKE 'org.%' OR app_id LIKE '__.%')
