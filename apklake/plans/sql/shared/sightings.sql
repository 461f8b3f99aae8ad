SELECT apk_sha256, min(created_at) AS first_seen FROM download_records WHERE created_at IS NOT NULL GROUP BY ALL
