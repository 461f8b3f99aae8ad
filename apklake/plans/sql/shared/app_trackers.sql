SELECT app_id, tracker FROM release_trackers JOIN latest USING (app_id, apk_sha256)
