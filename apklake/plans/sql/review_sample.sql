SELECT *, count(*) OVER (PARTITION BY tracker) AS population, population / least(population, 20) AS weight
FROM (SELECT DISTINCT tracker, app_id, apk_sha256, relative_path, line_no, line FROM domain_hits WHERE source = 'main')
QUALIFY row_number() OVER (
    PARTITION BY tracker ORDER BY sha256(apk_sha256 || ':' || relative_path || ':' || line_no)) <= 20
