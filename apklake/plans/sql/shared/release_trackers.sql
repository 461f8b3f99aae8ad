SELECT DISTINCT app_id, apk_sha256, tracker FROM tracker_findings WHERE source = 'main'
