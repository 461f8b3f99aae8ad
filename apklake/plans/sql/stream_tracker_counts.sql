SELECT tracker, count(DISTINCT (apk_sha256, relative_path)) AS files,
       count(DISTINCT apk_sha256) AS releases, count(DISTINCT app_id) AS apps
FROM class_hits
WHERE source = 'main'
GROUP BY ALL
