SELECT app_id, version_code, apk_sha256
FROM all_releases
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY version_code DESC, apk_sha256 DESC) = 1
