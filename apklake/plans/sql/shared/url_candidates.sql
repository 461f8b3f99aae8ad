SELECT * EXCLUDE (valid_domain),
       regexp_full_match(domain, valid_domain) AS is_hit,
       regexp_full_match(lower(domain), valid_domain) AS is_hit_if_lowered
FROM (
    SELECT *,
           regexp_extract(line, 'https?:/[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]') AS url,
           regexp_extract(url, 'https?://([^/]+)/', 1) AS domain,
           '([a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?\.)+[a-z0-9][a-z0-9-]{0,61}[a-z0-9]' AS valid_domain
    FROM code_lines
    WHERE contains(line, 'const-string') AND (contains(line, 'http://') OR contains(line, 'https://'))
)
