SELECT tracker, count(*) AS releases, count(DISTINCT app_id) AS apps_ever, count(version_code) AS apps_now,
       count(version_code) / (SELECT count(*) FROM latest) AS share_now,
       rank() OVER (ORDER BY count(version_code) DESC) AS rank_now
FROM release_trackers LEFT JOIN latest USING (app_id, apk_sha256)
GROUP BY tracker
