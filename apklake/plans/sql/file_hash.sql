SELECT file_path, file_sha256 FROM tree_files
