SELECT app_id, apk_sha256, relative_path
FROM corpus_files
WHERE content_mode = 'text' AND content_text ILIKE '%privacy%' AND content_text ILIKE '%consent%'
