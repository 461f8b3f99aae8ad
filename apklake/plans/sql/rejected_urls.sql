SELECT url,
       CASE WHEN url IN ('http://', 'https://') THEN 'bare_scheme'
            WHEN domain = '' THEN 'no_domain'
            WHEN contains(domain, '@') OR contains(domain, ':') THEN 'user_or_port'
            WHEN is_hit_if_lowered THEN 'upper_case'
            ELSE 'bad_domain'
       END AS reason,
       count(*) AS line_count, count(DISTINCT apk_sha256) AS releases, count(DISTINCT app_id) AS apps
FROM (SELECT DISTINCT * FROM url_candidates WHERE NOT is_hit)
GROUP BY ALL
