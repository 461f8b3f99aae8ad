SELECT app_id, apk_sha256, relative_path, line_no, line, lines_before, lines_after,
       CASE WHEN starts_with(boundary, '.method ') THEN boundary END AS method_line
FROM (
    SELECT *,
           coalesce(list(line) OVER (file ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), []) AS lines_before,
           coalesce(list(line) OVER (file ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), []) AS lines_after,
           last_value(CASE WHEN line LIKE '.method %' OR line LIKE '.end method%' THEN line END IGNORE NULLS)
               OVER file AS boundary
    FROM (SELECT DISTINCT * FROM text_lines)
    WINDOW file AS (PARTITION BY apk_sha256, relative_path ORDER BY line_no)
)
WHERE contains(lower(line), 'getlastknownlocation')
