SELECT analysis_requests.*, app_id
FROM analysis_requests
JOIN (
    SELECT DISTINCT task_id, app_id
    FROM (SELECT task_id, unnest(patterns) AS pattern FROM analysis_requests WHERE status = 'ok')
    JOIN (SELECT DISTINCT app_id FROM corpus_files)
      ON app_id LIKE translate(regexp_replace(pattern, '[!%_]', '!\0', 'g'), '*?', '%_') ESCAPE '!'
) USING (task_id)
