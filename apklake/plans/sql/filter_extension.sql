SELECT app_id, apk_sha256, relative_path, extension
FROM corpus_files
WHERE lower(extension) IN ('htm', 'html', 'js')
