-- A frequent set is extended by each permission that sorts after its last one.
WITH RECURSIVE holders AS (SELECT permission, list(app_id) AS app_ids FROM app_permissions GROUP BY ALL),
bundles AS (
    SELECT []::VARCHAR[] AS names, list(app_id) AS app_ids, count(*) AS all_apps FROM latest
    UNION ALL
    SELECT list_append(names, permission), list_intersect(bundles.app_ids, holders.app_ids) AS shared, all_apps
    FROM bundles
    JOIN holders ON permission > coalesce(names[-1], '')
    WHERE len(shared) >= 3 AND 50 * len(shared) >= all_apps
)
SELECT array_to_string(names, ',') AS bundle, len(names) AS bundle_size,
       len(app_ids) AS apps, len(app_ids) / all_apps AS share
FROM bundles
WHERE len(names) > 0
