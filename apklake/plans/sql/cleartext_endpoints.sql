SELECT app_id, domain, apk_sha256,
       list_sort(list_distinct(list(url) FILTER (url LIKE 'http:%'))) AS urls,
       list_sort(list_distinct(list(class_name) FILTER (url LIKE 'http:%'))) AS classes,
       bool_or(url LIKE 'https:%') AS also_https
FROM url_hits JOIN latest USING (app_id, apk_sha256)
GROUP BY ALL
HAVING bool_or(url LIKE 'http:%')
