SELECT app_id, version_name, version_code, apk_sha256,
       list(line ORDER BY relative_path, line_no) AS lines,
       list_sort(list_distinct(list(developer))) AS inferred_developers,
       coalesce(list(class_name ORDER BY relative_path) FILTER (class_name IS NOT NULL), []) AS classes
FROM device_id_lines
GROUP BY ALL
