SELECT app_id, version_code, apk_sha256,
       lag(apk_sha256) OVER (PARTITION BY app_id ORDER BY version_code, apk_sha256) AS previous_sha256
FROM all_releases
QUALIFY previous_sha256 IS NOT NULL
