SELECT permission, protection_level, count(*) AS apps, count(*) / (SELECT count(*) FROM latest) AS share,
       rank() OVER (PARTITION BY protection_level ORDER BY count(*) DESC) AS rank_in_level
FROM app_permissions
GROUP BY permission, protection_level
