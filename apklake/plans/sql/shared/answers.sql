WITH scanned AS (
    SELECT 'task_permission_scan' AS task, NULL AS source, app_id, version_name, version_code, apk_sha256
    FROM permission_hits
    UNION SELECT 'task_url_extraction', NULL, app_id, version_name, version_code, apk_sha256 FROM url_hits
    UNION SELECT 'task_tracker_classname_scan', source, app_id, version_name, version_code, apk_sha256 FROM class_hits
    UNION SELECT 'task_tracker_domain_scan', source, app_id, version_name, version_code, apk_sha256 FROM domain_hits
),
found AS (
    SELECT task_id, app_id, version_name, version_code, apk_sha256
    FROM requested_apps JOIN scanned USING (task, app_id)
    WHERE source IS NOT DISTINCT FROM tracker_list
    UNION SELECT task_id, app_id, version_name, version_code, apk_sha256 FROM requested_text
    UNION SELECT task_id, app_id, version_name, version_code, apk_sha256 FROM requested_code
)
SELECT task_id, status,
       CASE WHEN status = 'no_input' THEN 0
            WHEN status = 'ok' AND output_limit > 0 THEN least(coalesce(releases, 0), output_limit)
            WHEN status = 'ok' THEN coalesce(releases, 0)
       END AS total,
       CASE status WHEN 'no_input' THEN 0 WHEN 'ok' THEN output_limit END AS output_limit
FROM analysis_requests
LEFT JOIN (SELECT task_id, count(*) AS releases FROM found GROUP BY ALL) USING (task_id)
