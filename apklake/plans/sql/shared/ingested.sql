SELECT app_id, version_code, version_name, apk_sha256, tree_files.* EXCLUDE (file_path, tree_root)
FROM tree_files
JOIN identities USING (tree_root)
WHERE tree_root IN (SELECT min(tree_root) FROM identities WHERE problem IS NULL GROUP BY app_id, apk_sha256)
