SELECT tracker, permission, count(*) AS apps_both, count(*) / carriers AS share_with,
       (askers - count(*)) / nullif(all_apps - carriers, 0) AS share_without,
       share_with / nullif(share_without, 0) AS ratio
FROM (
    SELECT *, count(*) OVER (PARTITION BY tracker) AS carriers, (SELECT count(*) FROM latest) AS all_apps
    FROM app_trackers
)
JOIN (SELECT *, count(*) OVER (PARTITION BY permission) AS askers FROM app_permissions) USING (app_id)
WHERE protection_level = 'dangerous'
GROUP BY tracker, permission, carriers, askers, all_apps
