SELECT app_id, apk_sha256, relative_path, line_no, line FROM text_lines
