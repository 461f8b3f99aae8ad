WITH apps AS (
    SELECT app_id, coalesce(genre, 'unknown') AS genre,
           count(*) OVER (PARTITION BY coalesce(current_listings.genre, 'unknown')) AS n
    FROM latest LEFT JOIN current_listings USING (app_id)
),
held AS (
    SELECT app_id, permission, count(*) OVER (PARTITION BY genre, permission) AS k
    FROM app_permissions JOIN apps USING (app_id) SEMI JOIN permission_levels USING (permission)
)
SELECT app_id, genre, coalesce(sum(-ln((k + 1) / (n + 2))), 0) AS surprise,
       first(permission ORDER BY k, permission) AS rarest_permission
FROM apps LEFT JOIN held USING (app_id)
GROUP BY ALL
