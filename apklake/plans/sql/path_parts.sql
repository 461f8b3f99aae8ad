SELECT file_path, relative_path, filename, extension FROM tree_files
