SELECT domain,
       row_number() OVER (ORDER BY count(DISTINCT app_id) DESC, count(DISTINCT apk_sha256) DESC, domain) AS place,
       count(DISTINCT app_id) AS apps, count(DISTINCT apk_sha256) AS releases, count(DISTINCT url) AS urls,
       count(*) AS line_count, first(url ORDER BY url_lines DESC, url) AS top_url
FROM (SELECT *, count(*) OVER (PARTITION BY url) AS url_lines FROM (SELECT DISTINCT * FROM url_hits))
GROUP BY domain
QUALIFY place <= 100
