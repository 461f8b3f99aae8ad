SELECT app_id, version_name, version_code, apk_sha256, count(*) AS row_count FROM device_id_lines GROUP BY ALL
