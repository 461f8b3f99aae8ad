SELECT file_path, tree_root,
       substr(file_path, length(tree_root) + 1) AS relative_path,
       string_split(file_path, '/')[-1] AS filename,
       string_split(string_split(file_path, '/')[-1], '.')[-1] AS extension,
       CASE WHEN lower(extension) IN
                 ('css', 'csv', 'htm', 'html', 'js', 'json', 'log', 'smali', 'txt', 'xml', 'yaml', 'yml')
            THEN regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g')
       END AS content_text,
       CASE WHEN content_text IS NULL THEN content END AS content_blob,
       CASE WHEN content_text IS NULL THEN 'blob' ELSE 'text' END AS content_mode,
       sha256(content) AS file_sha256
FROM decoded_files
