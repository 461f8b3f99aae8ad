-- SQL has no XML or YAML parser. A manifest counts as well-formed here if its root element is closed.
SELECT tree_root, string_split(tree_root, '/')[-1] AS apk_sha256,
       CASE WHEN regexp_matches(manifest, '</manifest>\s*$')
            THEN nullif(regexp_extract(manifest, '<manifest[^>]* package="([^"]*)"', 1), '')
       END AS app_id,
       try_cast(regexp_extract(versions, '(?m)^ +versionCode: [''"]?(-?\d+)[''"]?$', 1) AS BIGINT) AS version_code,
       CASE WHEN written_name LIKE '''%' THEN replace(written_name[2:-2], '''''', '''')
            WHEN written_name LIKE '"%' THEN written_name[2:-2]
            WHEN written_name NOT IN ('', 'null') THEN written_name
       END AS version_name,
       CASE WHEN NOT has_manifest THEN 'no_manifest'
            WHEN NOT regexp_matches(coalesce(manifest, ''), '</manifest>\s*$') THEN 'bad_manifest'
            WHEN NOT regexp_full_match(coalesce(app_id, ''), '[A-Za-z][A-Za-z0-9_.]*') THEN 'bad_app_id'
            WHEN version_code IS NULL THEN 'no_version'
       END AS problem
FROM (
    SELECT tree_root,
           bool_or(relative_path = '/AndroidManifest.xml') AS has_manifest,
           max(content_text) FILTER (relative_path = '/AndroidManifest.xml') AS manifest,
           max(content_text) FILTER (relative_path = '/apktool.yml') AS versions,
           regexp_extract(versions, '(?m)^ +versionName: (.*)$', 1) AS written_name
    FROM tree_files
    GROUP BY tree_root
)
