SELECT file_sha256, count(DISTINCT app_id) AS apps, count(DISTINCT apk_sha256) AS releases, count(*) AS copies,
       first(relative_path ORDER BY at_path DESC, relative_path) AS usual_path,
       (sum(size) - max(size))::BIGINT AS redundant_bytes
FROM (SELECT *, count(*) OVER (PARTITION BY file_sha256, relative_path) AS at_path FROM sized_files)
GROUP BY file_sha256
HAVING apps >= 2
