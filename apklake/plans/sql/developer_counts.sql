SELECT app_id, version_name, version_code, apk_sha256,
       list_sort(list_distinct(list(developer))) AS inferred_developers,
       count(DISTINCT developer) AS inferred_developer_count
FROM smali
GROUP BY ALL
