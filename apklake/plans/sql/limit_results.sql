SELECT app_id, version_name, version_code, apk_sha256,
       list(DISTINCT url ORDER BY url) AS urls,
       list(DISTINCT domain ORDER BY domain) AS domains,
       coalesce(list(class_name ORDER BY relative_path) FILTER (class_name IS NOT NULL), []) AS classes,
       list(line ORDER BY relative_path, line_no) AS lines
FROM url_hits
GROUP BY ALL
ORDER BY app_id, version_name NULLS FIRST, version_code, apk_sha256
LIMIT 500
