SELECT app_id, version_code, apk_sha256, previous_sha256,
       count(*) FILTER (earlier IS NULL) AS added, count(*) FILTER (later IS NULL) AS removed,
       count(*) FILTER (earlier <> later) AS changed, count(*) FILTER (earlier = later) AS unchanged
FROM (
    SELECT updates.*, relative_path,
           max(file_sha256) FILTER (files.apk_sha256 = previous_sha256) AS earlier,
           max(file_sha256) FILTER (files.apk_sha256 = updates.apk_sha256) AS later
    FROM updates
    JOIN corpus_files AS files
      ON files.app_id = updates.app_id AND files.apk_sha256 IN (updates.apk_sha256, previous_sha256)
    GROUP BY ALL
)
GROUP BY ALL
