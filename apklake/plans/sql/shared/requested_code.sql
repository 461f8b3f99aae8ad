SELECT task_id, output_limit, with_developers, with_classes, code_lines.*
FROM requested_apps
JOIN code_lines USING (app_id)
WHERE task = 'task_code_scan'
  AND CASE WHEN case_sensitive
           THEN contains(relative_path, fragment)
                AND list_bool_and(list_transform(terms, lambda term: contains(line, term)))
           ELSE contains(lower(relative_path), lower(fragment))
                AND list_bool_and(list_transform(terms, lambda term: contains(lower(line), lower(term))))
      END
