WITH kept AS (
    SELECT app_id, version_code, apk_sha256,
           lag(apk_sha256) OVER app AS previous_sha256, row_number() OVER app AS place
    FROM all_releases WHERE has_code
    WINDOW app AS (PARTITION BY app_id ORDER BY version_code, apk_sha256)
),
held AS (
    SELECT app_id, tracker, list(place) AS places
    FROM release_trackers JOIN kept USING (app_id, apk_sha256) GROUP BY ALL
)
SELECT app_id, version_code, apk_sha256, previous_sha256, tracker,
       CASE WHEN list_contains(places, place - 1) THEN 'dropped'
            WHEN list_min(places) < place THEN 'returned'
            ELSE 'adopted'
       END AS direction
FROM kept JOIN held USING (app_id)
WHERE place > 1 AND list_contains(places, place) <> list_contains(places, place - 1)
