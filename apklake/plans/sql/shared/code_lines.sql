SELECT app_id, version_name, version_code, apk_sha256, relative_path, class_name, developer,
       unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (SELECT *, string_split(content_text, chr(10)) AS lines FROM smali)
