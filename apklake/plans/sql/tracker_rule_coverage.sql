WITH hits AS (
    SELECT 'class' AS kind, app_id, apk_sha256, relative_path, 0 AS line_no, priorities
    FROM class_hits WHERE source = 'main'
    UNION
    SELECT 'domain', app_id, apk_sha256, relative_path, line_no, priorities
    FROM domain_hits WHERE source = 'main'
)
SELECT kind, rule, tracker, priority,
       count(*) FILTER (winner = priority) AS won_hits,
       count(*) FILTER (winner < priority) AS lost_hits,
       count(DISTINCT app_id) FILTER (winner = priority) AS apps,
       CASE WHEN won_hits > 0 THEN 'active' WHEN lost_hits > 0 THEN 'shadowed' ELSE 'unused' END AS state
FROM rules
LEFT JOIN (SELECT kind, app_id, priorities[1] AS winner, unnest(priorities) AS priority FROM hits)
    USING (kind, priority)
WHERE source = 'main' AND usable
GROUP BY kind, rule, tracker, priority
