WITH capabilities(capability, method, permissions) AS (
    VALUES ('phone', 'getDeviceId', ['READ_PHONE_STATE']),
           ('location', 'getLastKnownLocation', ['ACCESS_FINE_LOCATION', 'ACCESS_COARSE_LOCATION']),
           ('accounts', 'getAccounts', ['GET_ACCOUNTS']),
           ('network', 'openConnection', ['INTERNET'])
), asked AS (
    SELECT DISTINCT app_id, apk_sha256, capability, true AS is_asked
    FROM permission_hits JOIN capabilities ON permission IN ['android.permission.' || name FOR name IN permissions]
), called AS (
    SELECT app_id, apk_sha256, capability, count(*) AS calls, count(tracker) AS by_trackers,
           count(*) FILTER (tracker IS NULL AND starts_with(class_name, app_id || '.')) AS by_app,
           list(DISTINCT tracker ORDER BY tracker) FILTER (tracker IS NOT NULL) AS names
    FROM (SELECT DISTINCT app_id, apk_sha256, relative_path, class_name, line_no, line FROM code_lines)
    JOIN capabilities ON contains(line, 'invoke-') AND contains(line, '->' || method || '(')
    LEFT JOIN verdicts ON source = 'main' AND kind = 'class' AND subject = class_name
    GROUP BY ALL
)
SELECT app_id, apk_sha256, capability, coalesce(is_asked, false) AS declared,
       coalesce(by_app, 0) AS own_calls, coalesce(by_trackers, 0) AS tracker_calls,
       coalesce(calls - by_app - by_trackers, 0) AS other_calls, coalesce(names, []) AS trackers,
       CASE WHEN NOT declared THEN 'undeclared'
            WHEN calls IS NULL THEN 'unused'
            WHEN calls = by_trackers THEN 'trackers_only'
            ELSE 'used'
       END AS verdict
FROM asked FULL JOIN called USING (app_id, apk_sha256, capability)
