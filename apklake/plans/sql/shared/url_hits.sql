SELECT * FROM url_candidates WHERE is_hit
