SELECT hits.*, coalesce(protection_level, 'unidentified') AS protection_level
FROM (
    SELECT *, regexp_extract(line, 'android:name="([a-zA-Z0-9_.]+)"', 1) AS permission
    FROM text_lines
    WHERE relative_path = '/AndroidManifest.xml'
      AND contains(line, 'permission ') AND contains(line, ' android:name="')
) AS hits
LEFT JOIN permission_levels USING (permission)
