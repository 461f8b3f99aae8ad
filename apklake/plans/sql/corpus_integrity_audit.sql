SELECT *
FROM (
    UNPIVOT (
        SELECT app_id, apk_sha256,
               count(*) - count(DISTINCT relative_path) AS repeated_rows,
               1 - bool_or(relative_path = '/AndroidManifest.xml' AND content_mode = 'text')::BIGINT AS no_manifest,
               1 - bool_or(content_mode = 'blob')::BIGINT AS no_blobs,
               count(DISTINCT relative_path) FILTER (sha256(content_blob) <> file_sha256) AS hash_mismatch,
               count(DISTINCT relative_path) FILTER (
                   NOT (content_mode = 'text' AND content_text IS NOT NULL AND content_blob IS NULL)
                   AND NOT (content_mode = 'blob' AND content_text IS NULL AND content_blob IS NOT NULL)
               ) AS wrong_content,
               count(DISTINCT relative_path) FILTER (
                   filename <> regexp_extract(relative_path, '[^/]*$')
                   OR extension <> regexp_extract(relative_path, '[^/.]*$')
               ) AS wrong_name
        FROM corpus_files
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (app_id, apk_sha256)) INTO NAME problem VALUE affected
)
WHERE affected > 0
