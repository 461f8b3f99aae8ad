SELECT all_releases.app_id, apk_sha256, first_seen, record_id, retrieved_at,
       listing.title, listing.developer, listing.installs, listing.score
FROM all_releases
LEFT JOIN sightings USING (apk_sha256)
LEFT JOIN store_records
  ON store_records.app_id = all_releases.app_id AND listing IS NOT NULL AND retrieved_at <= first_seen
QUALIFY row_number() OVER (PARTITION BY apk_sha256 ORDER BY retrieved_at DESC, record_id DESC) = 1
