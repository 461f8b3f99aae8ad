SELECT (created_at AT TIME ZONE 'UTC')::DATE AS download_day, count(*) AS downloads,
       count(*) FILTER (apk_sha256 IS NULL) AS failed, count(DISTINCT app_id) AS apps,
       count(DISTINCT apk_sha256) FILTER (created_at = first_seen) AS new_packages
FROM (SELECT DISTINCT * FROM download_records WHERE created_at IS NOT NULL)
LEFT JOIN sightings USING (apk_sha256)
GROUP BY ALL
