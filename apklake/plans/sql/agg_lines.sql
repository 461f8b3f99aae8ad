SELECT app_id, version_name, version_code, apk_sha256, list(line ORDER BY relative_path, line_no) AS lines
FROM device_id_lines
GROUP BY ALL
