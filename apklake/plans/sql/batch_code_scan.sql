SELECT task_id, app_id, version_name, version_code, apk_sha256,
       list(line ORDER BY relative_path, line_no) AS lines,
       CASE WHEN with_developers THEN list_sort(list_distinct(list(developer))) END AS inferred_developers,
       CASE WHEN with_classes
            THEN coalesce(list(class_name ORDER BY relative_path, line_no) FILTER (class_name IS NOT NULL), [])
       END AS classes
FROM requested_code
GROUP BY task_id, output_limit, with_developers, with_classes, app_id, version_name, version_code, apk_sha256
QUALIFY output_limit <= 0 OR output_limit >= row_number() OVER (
    PARTITION BY task_id ORDER BY app_id, version_name NULLS FIRST, version_code, apk_sha256)
