SELECT DISTINCT used.*
FROM (
    SELECT apk_sha256, class_name AS src,
           replace(unnest(regexp_extract_all(content_text, 'L([A-Za-z0-9_$/]+);', 1)), '/', '.') AS dst
    FROM smali
) AS used
JOIN smali ON smali.apk_sha256 = used.apk_sha256 AND smali.class_name = used.dst
