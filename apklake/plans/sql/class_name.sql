SELECT app_id, apk_sha256, relative_path, class_name FROM smali
