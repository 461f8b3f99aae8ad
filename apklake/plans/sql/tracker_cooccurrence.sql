WITH carried AS (SELECT *, count(*) OVER (PARTITION BY tracker) AS apps FROM app_trackers)
SELECT a.tracker AS tracker_a, b.tracker AS tracker_b, a.apps AS apps_a, b.apps AS apps_b, count(*) AS apps_both,
       count(*) / (a.apps + b.apps - count(*)) AS jaccard,
       count(*) * (SELECT count(*) FROM latest) / (a.apps * b.apps) AS lift
FROM carried AS a JOIN carried AS b ON a.app_id = b.app_id AND a.tracker < b.tracker
GROUP BY a.tracker, b.tracker, a.apps, b.apps
