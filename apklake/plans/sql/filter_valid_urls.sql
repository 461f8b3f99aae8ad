SELECT app_id, apk_sha256, relative_path, line_no, url, domain FROM url_hits
