SELECT task_id, app_id, version_name, version_code, apk_sha256,
       list(DISTINCT relative_path ORDER BY relative_path) AS paths
FROM requested_text
GROUP BY task_id, output_limit, app_id, version_name, version_code, apk_sha256
QUALIFY output_limit <= 0 OR output_limit >= row_number() OVER (
    PARTITION BY task_id ORDER BY app_id, version_name NULLS FIRST, version_code, apk_sha256)
