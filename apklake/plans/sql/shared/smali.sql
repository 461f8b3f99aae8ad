SELECT * EXCLUDE (parts, segments, domain_at),
       CASE WHEN len(parts) > 0
            THEN array_to_string(list_append(parts[:len(parts) - 1], replace(parts[-1], '.smali', '')), '.')
       END AS class_name,
       segments[domain_at + 1] AS developer
FROM (
    SELECT *,
           string_split(relative_path, '/') AS segments,
           list_filter(string_split(relative_path, '/'), lambda part: part <> '')[2:] AS parts,
           list_position(
               list_transform(
                   string_split(relative_path, '/'),
                   lambda part: part IN ('com', 'edu', 'gov', 'int', 'mil', 'net', 'org')),
               true) AS domain_at
    FROM corpus_files
    WHERE content_mode = 'text' AND lower(extension) = 'smali'
)
