SELECT file_path AS full_filename, string_split(file_path, '/')[-1] AS base_filename,
       sha256(content) AS file_sha256, octet_length(content) AS size_bytes,
       count(*) OVER (PARTITION BY content) AS copies
FROM package_files
