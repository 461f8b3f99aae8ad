WITH kept AS (
    SELECT app_id, version_code, apk_sha256, count(*) OVER (PARTITION BY app_id) AS last_place,
           row_number() OVER (PARTITION BY app_id ORDER BY version_code, apk_sha256) AS place
    FROM all_releases WHERE has_code
)
SELECT app_id, domain, row_number() OVER (PARTITION BY app_id, domain ORDER BY island) AS run_no,
       min(version_code) AS first_version_code, max(version_code) AS last_version_code,
       count(*) AS releases, bool_or(place = last_place) AS still_present
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY app_id, domain ORDER BY place) AS island
    FROM (SELECT DISTINCT app_id, apk_sha256, domain FROM url_hits) JOIN kept USING (app_id, apk_sha256)
)
GROUP BY app_id, domain, island
