WITH seen AS (
    SELECT *, date_trunc('quarter', first_seen AT TIME ZONE 'UTC') AS seen_in
    FROM all_releases JOIN sightings USING (apk_sha256)
),
known AS (
    SELECT quarter_start::DATE AS quarter_start, app_id,
           last(apk_sha256 ORDER BY version_code, apk_sha256) AS apk_sha256,
           count(*) OVER (PARTITION BY quarter_start) AS known_apps
    FROM (SELECT unnest(generate_series(min(seen_in), max(seen_in), INTERVAL 3 MONTH)) AS quarter_start FROM seen)
    JOIN seen ON seen_in <= quarter_start
    GROUP BY quarter_start, app_id
)
SELECT quarter_start, tracker, count(*) AS apps, known_apps, count(*) / known_apps AS share
FROM known JOIN release_trackers USING (app_id, apk_sha256)
GROUP BY quarter_start, tracker, known_apps
