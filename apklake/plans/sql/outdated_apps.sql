SELECT app_id, CASE WHEN names IS NULL THEN 'absent' ELSE 'outdated' END AS reason,
       version AS store_version, names[-1] AS stored_version, installs
FROM current_listings
LEFT JOIN (
    SELECT app_id, list(version_name ORDER BY version_code, apk_sha256, version_name NULLS FIRST) AS names
    FROM corpus_files
    GROUP BY ALL
) USING (app_id)
WHERE names IS NULL OR version <> 'varies' AND NOT list_contains(list_distinct(names), version)
