WITH RECURSIVE entries AS (
    SELECT app_id, apk_sha256,
           unnest(regexp_extract_all(
               content_text, '<(?:application|activity|service|receiver|provider)\s[^>]*android:name="([^"]*)"', 1
           )) AS name
    FROM corpus_files
    WHERE relative_path = '/AndroidManifest.xml' AND content_mode = 'text'
),
reached (apk_sha256, class_name, hops) USING KEY (apk_sha256, class_name) AS (
    SELECT DISTINCT apk_sha256, CASE WHEN name LIKE '.%' THEN app_id || name ELSE name END, 0::BIGINT FROM entries
    UNION ALL
    SELECT DISTINCT class_links.apk_sha256, dst, reached.hops + 1
    FROM reached
    JOIN class_links ON class_links.apk_sha256 = reached.apk_sha256 AND src = reached.class_name
    ANTI JOIN recurring.reached AS known ON known.apk_sha256 = class_links.apk_sha256 AND known.class_name = dst
)
SELECT app_id, apk_sha256, tracker, count(*) AS classes, count(hops) AS reachable_classes, min(hops) AS min_hops
FROM (SELECT DISTINCT app_id, apk_sha256, class_name, tracker FROM class_hits WHERE source = 'main')
LEFT JOIN reached USING (apk_sha256, class_name)
GROUP BY ALL
