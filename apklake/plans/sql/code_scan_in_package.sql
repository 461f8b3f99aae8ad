SELECT app_id, version_name, version_code, apk_sha256, list(line ORDER BY relative_path, line_no) AS lines
FROM code_lines
WHERE contains(relative_path, 'com/adzuvo') AND contains(line, 'const-string') AND contains(line, 'http')
GROUP BY ALL
