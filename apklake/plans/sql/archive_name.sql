SELECT app_id, version_code, apk_sha256,
       app_id || '-' || version_code || '-' || apk_sha256[:12] || '.apk' AS archive_name
FROM all_releases
