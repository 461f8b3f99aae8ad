SELECT task_id, asked.app_id, requested_at, record_id, apk_sha256, created_at AS downloaded_at
FROM (
    SELECT task_id, arguments ->> 'appid' AS app_id, created_at AS requested_at
    FROM requests
    WHERE action_name = 'retrieve_apk' AND created_at IS NOT NULL AND json_type(arguments, 'appid') = 'VARCHAR'
) AS asked
LEFT JOIN download_records
  ON download_records.app_id = asked.app_id AND apk_sha256 IS NOT NULL
 AND created_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY created_at, record_id) = 1
