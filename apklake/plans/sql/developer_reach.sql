SELECT developer, count(DISTINCT app_id) AS apps,
       count(DISTINCT app_id) FILTER (is_foreign) AS foreign_apps,
       count(DISTINCT apk_sha256) FILTER (is_foreign) AS releases,
       count(DISTINCT class_name) FILTER (is_foreign) AS classes,
       foreign_apps / (SELECT count(*) FROM latest) AS foreign_share
FROM (SELECT *, NOT list_contains(string_split(app_id, '.'), developer) AS is_foreign FROM smali)
WHERE developer IS NOT NULL
GROUP BY developer
HAVING foreign_apps > 0
