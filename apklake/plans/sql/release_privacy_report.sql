SELECT app_id, version_name, version_code, apk_sha256,
       count(DISTINCT relative_path) AS files,
       count(DISTINCT permission) AS permission_count,
       list_sort(list_distinct(list(CASE WHEN protection_level = 'dangerous' THEN permission END)))
           AS dangerous_permissions,
       count(DISTINCT domain) AS domain_count,
       count(DISTINCT url) FILTER (url LIKE 'http:%') AS cleartext_urls,
       list_sort(list_distinct(list(tracker))) AS trackers,
       count(DISTINCT tracker) AS tracker_count
FROM (
    SELECT app_id, version_name, version_code, apk_sha256, relative_path FROM corpus_files
    UNION ALL BY NAME
    SELECT app_id, version_name, version_code, apk_sha256, permission, protection_level
    FROM permission_hits WHERE permission <> ''
    UNION ALL BY NAME
    SELECT app_id, version_name, version_code, apk_sha256, url, domain FROM url_hits
    UNION ALL BY NAME
    SELECT app_id, version_name, version_code, apk_sha256, tracker FROM tracker_findings WHERE source = 'main'
)
GROUP BY ALL
