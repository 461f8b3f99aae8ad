SELECT package, build, files, count(*) AS releases, count(DISTINCT app_id) AS apps, count(version_code) AS apps_now
FROM (
    SELECT app_id, apk_sha256, package, count(DISTINCT file_sha256) AS files,
           sha256(string_agg(DISTINCT file_sha256, ',' ORDER BY file_sha256)) AS build
    FROM (SELECT *, regexp_replace(class_name, '\.[^.]*$', '') AS package FROM smali WHERE contains(class_name, '.'))
    GROUP BY app_id, apk_sha256, package
    QUALIFY count(DISTINCT app_id) OVER (PARTITION BY package) >= 3
)
LEFT JOIN latest USING (app_id, apk_sha256)
GROUP BY ALL
