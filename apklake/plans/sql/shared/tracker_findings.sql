SELECT *
FROM (
    SELECT app_id, version_name, version_code, apk_sha256, source, 'class' AS kind, tracker FROM class_hits
    UNION
    SELECT app_id, version_name, version_code, apk_sha256, source, 'domain', tracker FROM domain_hits
)
WHERE tracker <> '(not detected for None)'
