SELECT CASE grouping(content_mode, extension) WHEN 0 THEN 'extension' WHEN 1 THEN 'mode' ELSE 'all' END AS grain,
       content_mode, extension, count(*) AS files, count(DISTINCT apk_sha256) AS releases,
       count(DISTINCT app_id) AS apps, count(DISTINCT file_sha256) AS distinct_contents,
       sum(size)::BIGINT AS total_bytes, max(size) AS max_bytes
FROM sized_files
GROUP BY ROLLUP (content_mode, extension)
