SELECT sha256(content) AS apk_sha256, first(file_path ORDER BY landed_at, file_path) AS first_path,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT file_path) AS deliveries, octet_length(content) AS size_bytes
FROM package_files
GROUP BY content
