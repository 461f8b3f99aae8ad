WITH pairs AS (
    SELECT app_id, version_code, apk_sha256,
           lag(apk_sha256) OVER (PARTITION BY app_id ORDER BY version_code, apk_sha256) AS previous_sha256
    FROM all_releases WHERE has_manifest
)
SELECT pairs.*, permission, protection_level,
       CASE WHEN bool_or(held.apk_sha256 = pairs.apk_sha256) THEN 'added' ELSE 'removed' END AS direction
FROM pairs
JOIN release_permissions AS held
  ON held.app_id = pairs.app_id AND held.apk_sha256 IN (pairs.apk_sha256, previous_sha256)
WHERE previous_sha256 IS NOT NULL
GROUP BY ALL
HAVING count(*) = 1
