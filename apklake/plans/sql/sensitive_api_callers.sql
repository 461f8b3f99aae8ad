SELECT api_method,
       CASE WHEN tracker IS NOT NULL THEN 'tracker'
            WHEN starts_with(class_name, app_id || '.') THEN 'own'
            ELSE 'other'
       END AS party,
       tracker, count(*) AS calls, count(DISTINCT apk_sha256) AS releases, count(DISTINCT app_id) AS apps
FROM (SELECT DISTINCT * FROM code_lines WHERE contains(line, 'invoke-'))
JOIN (SELECT unnest(['getDeviceId', 'getLastKnownLocation', 'getInstalledPackages', 'getAccounts']) AS api_method)
  ON contains(line, '->' || api_method || '(')
LEFT JOIN verdicts ON source = 'main' AND kind = 'class' AND subject = class_name
GROUP BY ALL
