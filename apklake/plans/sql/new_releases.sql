SELECT identities.*,
       CASE WHEN problem IS NOT NULL THEN 'invalid'
            WHEN has_code IS NOT NULL THEN 'duplicate'
            WHEN tree_root > min(tree_root) OVER (PARTITION BY app_id, apk_sha256, problem) THEN 'duplicate'
            ELSE 'new'
       END AS status
FROM identities LEFT JOIN all_releases USING (app_id, apk_sha256)
