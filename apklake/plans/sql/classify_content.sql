SELECT file_path, content_mode, content_text, content_blob FROM tree_files
