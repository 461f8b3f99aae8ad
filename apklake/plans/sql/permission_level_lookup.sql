SELECT app_id, apk_sha256, relative_path, line_no, permission, protection_level FROM permission_hits
