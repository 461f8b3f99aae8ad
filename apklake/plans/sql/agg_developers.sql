SELECT app_id, version_name, version_code, apk_sha256,
       list_sort(list_distinct(list(developer))) AS inferred_developers
FROM device_id_lines
GROUP BY ALL
