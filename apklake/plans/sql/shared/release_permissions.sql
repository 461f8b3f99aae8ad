SELECT DISTINCT app_id, apk_sha256, permission, protection_level FROM permission_hits WHERE permission <> ''
