SELECT app_id, version_name, version_code, apk_sha256, list(DISTINCT relative_path ORDER BY relative_path) AS paths
FROM device_id_lines
GROUP BY ALL
