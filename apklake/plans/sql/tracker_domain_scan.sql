SELECT app_id, version_name, version_code, apk_sha256,
       coalesce(list(class_name ORDER BY relative_path) FILTER (class_name IS NOT NULL), []) AS classes,
       list(line ORDER BY relative_path, line_no) AS lines,
       list(DISTINCT tracker ORDER BY tracker) AS trackers,
       list_sort(list_distinct(list(rule))) AS domains,
       source AS tracker_list
FROM domain_hits
WHERE source = 'main'
GROUP BY ALL
