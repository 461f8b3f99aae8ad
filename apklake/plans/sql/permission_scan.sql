SELECT app_id, version_name, version_code, apk_sha256,
       list(permission ORDER BY line_no) AS permissions,
       list(protection_level ORDER BY line_no) AS protection_levels
FROM permission_hits
GROUP BY ALL
