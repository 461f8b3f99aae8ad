WITH changes AS (
    SELECT DISTINCT updates.app_id, updates.apk_sha256, previous_sha256, later.relative_path,
           string_split(later.content_text, chr(10)) AS later_lines,
           string_split(earlier.content_text, chr(10)) AS earlier_lines
    FROM updates
    JOIN smali AS later USING (apk_sha256)
    JOIN smali AS earlier ON earlier.apk_sha256 = previous_sha256 AND earlier.relative_path = later.relative_path
    WHERE earlier.file_sha256 <> later.file_sha256
),
later AS (SELECT apk_sha256, relative_path, unnest(later_lines) AS line FROM changes),
earlier AS (SELECT apk_sha256, relative_path, unnest(earlier_lines) AS line FROM changes)
SELECT app_id, apk_sha256, previous_sha256, relative_path,
       coalesce(added, []) AS added_lines, coalesce(removed, []) AS removed_lines
FROM changes
NATURAL LEFT JOIN (
    SELECT apk_sha256, relative_path, list(line ORDER BY line) AS added
    FROM (FROM later EXCEPT ALL FROM earlier) WHERE line <> '' GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT apk_sha256, relative_path, list(line ORDER BY line) AS removed
    FROM (FROM earlier EXCEPT ALL FROM later) WHERE line <> '' GROUP BY ALL
)
