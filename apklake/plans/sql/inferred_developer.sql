SELECT app_id, apk_sha256, relative_path, developer AS inferred_developer FROM smali
