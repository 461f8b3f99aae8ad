SELECT task_id, output_limit, app_id, version_name, version_code, apk_sha256, relative_path
FROM requested_apps
JOIN corpus_files USING (app_id)
WHERE task = 'task_text_search' AND content_mode = 'text'
  AND (len(extensions) = 0 OR lower(extension) IN list_transform(extensions, lambda name: lower(name)))
  AND CASE WHEN case_sensitive
           THEN contains(relative_path, fragment)
                AND list_bool_and(list_transform(terms, lambda term: contains(content_text, term)))
           ELSE contains(lower(relative_path), lower(fragment))
                AND list_bool_and(list_transform(terms, lambda term: contains(lower(content_text), lower(term))))
      END
