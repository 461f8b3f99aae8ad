WITH holders AS (
    SELECT domain, class_name, count(DISTINCT app_id) AS apps FROM url_hits WHERE class_name IS NOT NULL GROUP BY ALL
)
SELECT domain, count(DISTINCT string_split(app_id, '.')[:2]) AS makers, count(DISTINCT app_id) AS apps, top_class
FROM url_hits
LEFT JOIN verdicts ON source = 'main' AND kind = 'domain' AND subject = line
LEFT JOIN (SELECT domain, first(class_name ORDER BY apps DESC, class_name) AS top_class FROM holders GROUP BY ALL)
    USING (domain)
GROUP BY domain, top_class
HAVING count(subject) = 0 AND makers >= 3
