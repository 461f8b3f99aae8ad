SELECT app_id, version_name, version_code, apk_sha256, list_sort(list_distinct(list(class_name))) AS classes
FROM device_id_lines
GROUP BY ALL
