SELECT app_id, permission, protection_level FROM release_permissions JOIN latest USING (app_id, apk_sha256)
