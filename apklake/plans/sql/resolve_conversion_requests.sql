SELECT task_id,
       CASE WHEN file_path IS NULL THEN 'bad_request'
            WHEN content IS NULL THEN 'missing_file'
            WHEN row_number() OVER (PARTITION BY file_path ORDER BY coalesce(priority, 0), task_id) = 1 THEN 'ready'
            ELSE 'repeat'
       END AS status,
       file_path, sha256(content) AS apk_sha256
FROM (
    SELECT task_id, priority,
           CASE WHEN json_type(arguments, 'apk_filename') = 'VARCHAR' THEN arguments ->> 'apk_filename' END AS name,
           CASE WHEN name LIKE '/%' OR (arguments -> 'is_absolute_filepath')::VARCHAR = 'true' THEN name
                ELSE '/srv/buffer/' || name
           END AS file_path
    FROM requests
    WHERE action_name = 'convert_and_move_apk'
)
LEFT JOIN package_files USING (file_path)
