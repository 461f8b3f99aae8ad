SELECT coalesce(genre, 'unknown') AS genre, count(*) AS apps, count(*) FILTER (carried > 0) AS tracked_apps,
       avg(carried) AS mean_trackers, median(carried) AS median_trackers,
       coalesce(sum(installs) FILTER (carried > 0), 0) / nullif(sum(installs), 0) AS tracked_install_share
FROM (SELECT app_id, count(tracker) AS carried FROM latest LEFT JOIN app_trackers USING (app_id) GROUP BY ALL)
LEFT JOIN current_listings USING (app_id)
GROUP BY 1
