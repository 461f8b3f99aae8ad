SELECT app_id, version_code, apk_sha256,
       bool_or(content_mode = 'text' AND relative_path = '/AndroidManifest.xml') AS has_manifest,
       bool_or(content_mode = 'text' AND lower(extension) = 'smali') AS has_code
FROM corpus_files
GROUP BY ALL
