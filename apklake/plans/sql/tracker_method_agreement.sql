SELECT tracker,
       count(*) FILTER (kinds = ['class']) AS class_only,
       count(*) FILTER (kinds = ['domain']) AS domain_only,
       count(*) FILTER (len(kinds) = 2) AS by_both,
       by_both / count(*) AS agreement
FROM (SELECT tracker, apk_sha256, list(DISTINCT kind) AS kinds FROM tracker_findings WHERE source = 'main' GROUP BY ALL)
GROUP BY tracker
