SELECT app_id, version_name, version_code, apk_sha256, count(DISTINCT developer) AS developers
FROM device_id_lines
GROUP BY ALL
