SELECT app_id, apk_sha256, relative_path FROM corpus_files WHERE relative_path ILIKE '%com/adzuvo%'
