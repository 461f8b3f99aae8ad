SELECT app_id, version_name, version_code, apk_sha256,
       coalesce(list(class_name ORDER BY relative_path) FILTER (class_name IS NOT NULL), []) AS classes
FROM device_id_lines
GROUP BY ALL
