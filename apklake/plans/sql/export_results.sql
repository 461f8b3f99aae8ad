SELECT row_number() OVER (ORDER BY app_id, version_name NULLS FIRST, version_code, apk_sha256) AS record_no,
       *, least(count(*) OVER (), 500) AS total, 500::BIGINT AS output_limit
FROM (
    SELECT app_id, version_name, version_code, apk_sha256,
           list(permission ORDER BY line_no) AS permissions,
           list(protection_level ORDER BY line_no) AS protection_levels
    FROM permission_hits
    GROUP BY ALL
)
QUALIFY record_no <= 500
