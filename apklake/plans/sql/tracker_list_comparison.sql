SELECT app_id, apk_sha256,
       coalesce(list(tracker ORDER BY tracker) FILTER (len(sources) = 2), []) AS in_both,
       coalesce(list(tracker ORDER BY tracker) FILTER (sources = ['main']), []) AS only_main,
       coalesce(list(tracker ORDER BY tracker) FILTER (sources = ['second']), []) AS only_second
FROM (
    SELECT app_id, apk_sha256, tracker, list(DISTINCT source) AS sources
    FROM tracker_findings
    WHERE source IN ('main', 'second')
    GROUP BY ALL
)
GROUP BY ALL
