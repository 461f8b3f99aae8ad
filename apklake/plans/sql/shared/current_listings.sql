SELECT app_id, record_id, retrieved_at, listing.*,
       min(retrieved_at) OVER (PARTITION BY app_id) AS first_retrieved_at,
       count(DISTINCT record_id) OVER (PARTITION BY app_id) AS snapshots
FROM store_records
WHERE app_id IS NOT NULL AND retrieved_at IS NOT NULL AND listing IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY retrieved_at DESC, record_id DESC) = 1
