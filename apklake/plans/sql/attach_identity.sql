SELECT app_id, version_name, version_code, apk_sha256, relative_path
FROM tree_files JOIN identities USING (tree_root)
WHERE problem IS NULL
