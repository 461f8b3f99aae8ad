WITH RECURSIVE classes AS (
    SELECT app_id, apk_sha256, class_name,
           nullif(replace(regexp_extract(content_text, '(?m)^\.super L([^;\n]+);$', 1), '/', '.'), '') AS parent
    FROM smali
    WHERE class_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY apk_sha256, class_name ORDER BY relative_path) = 1
),
chains AS (
    SELECT apk_sha256, class_name, parent AS ancestor, []::VARCHAR[] AS met FROM classes
    UNION ALL
    SELECT chains.apk_sha256, chains.class_name, parent, list_append(met, ancestor)
    FROM chains JOIN classes ON classes.apk_sha256 = chains.apk_sha256 AND classes.class_name = ancestor
    WHERE NOT list_contains(met, ancestor)
),
ends AS (
    SELECT *
    FROM chains ANTI JOIN classes ON classes.apk_sha256 = chains.apk_sha256 AND classes.class_name = ancestor
)
SELECT classes.*, ancestor AS base_class, len(met) AS depth, met IS NULL AS in_cycle
FROM classes LEFT JOIN ends USING (apk_sha256, class_name)
