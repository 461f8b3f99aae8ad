SELECT app_id, version_name, version_code, apk_sha256,
       list(DISTINCT tracker ORDER BY tracker) AS trackers, source AS tracker_list
FROM class_hits
WHERE source = 'main'
GROUP BY ALL
