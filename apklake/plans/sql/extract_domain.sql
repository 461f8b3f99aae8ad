SELECT DISTINCT url, domain FROM url_candidates
