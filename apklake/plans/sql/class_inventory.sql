SELECT app_id, version_name, version_code, apk_sha256,
       list_sort(list_distinct(list(class_name))) AS classes, count(DISTINCT class_name) AS class_count
FROM smali
GROUP BY ALL
