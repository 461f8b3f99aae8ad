SELECT app_id, apk_sha256, relative_path, line_no, line FROM domain_hits WHERE source = 'main'
