WITH conflicts AS (
    SELECT app_id, version_code, list(apk_sha256 ORDER BY apk_sha256) AS hashes
    FROM all_releases GROUP BY ALL HAVING count(*) > 1
)
SELECT app_id, version_code, hashes,
       coalesce(list(relative_path ORDER BY relative_path) FILTER (holders < len(hashes) OR contents > 1), [])
           AS differing_paths,
       count(*) FILTER (holders = len(hashes) AND contents = 1) AS same_files
FROM conflicts
JOIN (
    SELECT app_id, version_code, relative_path,
           count(DISTINCT apk_sha256) AS holders, count(DISTINCT file_sha256) AS contents
    FROM corpus_files GROUP BY ALL
) USING (app_id, version_code)
GROUP BY app_id, version_code, hashes
