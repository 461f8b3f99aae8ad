SELECT task_id, task,
       CASE WHEN NOT list_has_all(coalesce(json_keys(arguments), []), ['task_name', 'task_arguments']) THEN 'rejected'
            WHEN json_type(arguments, 'task_name') <> 'VARCHAR' OR NOT starts_with(task, 'task_') THEN 'ignored'
            WHEN own_arguments IS NULL OR json_type(given) <> 'OBJECT'
              OR NOT list_has_all(own_arguments || ['app_parquet_basenames', 'limit'], json_keys(given))
              OR json_type(given, 'app_parquet_basenames') <> 'ARRAY'
              OR json_type(given, 'limit') NOT IN ('BIGINT', 'UBIGINT')
              OR NOT list_has_all(['ARRAY', 'NULL'], json_type(given, ['search_terms', 'extensions']))
              OR NOT list_has_all(
                     ['VARCHAR', 'NULL'], json_type(given, ['tracker_list_name', 'filename', 'package_name']))
              OR NOT list_has_all(
                     ['BOOLEAN'],
                     json_type(given, ['case_sensitive', 'with_inferred_developers', 'with_class_name']))
              OR NOT list_has_all(
                     ['VARCHAR'],
                     json_type(given, '$.app_parquet_basenames[*]') || json_type(given, '$.search_terms[*]')
                         || json_type(given, '$.extensions[*]'))
                THEN 'error'
            WHEN 'search_terms' IN own_arguments AND coalesce(json_array_length(given, 'search_terms'), 0) = 0
              OR 'tracker_list_name' IN own_arguments AND coalesce(given ->> 'tracker_list_name', '') = ''
                THEN 'no_input'
            ELSE 'ok'
       END AS status,
       coalesce(try_cast(given -> 'app_parquet_basenames' AS VARCHAR[]), ['*']) AS patterns,
       coalesce(try_cast(given ->> 'limit' AS BIGINT), 500) AS output_limit,
       given ->> 'tracker_list_name' AS tracker_list,
       given ->> '$.search_terms[*]' AS terms,
       given ->> '$.extensions[*]' AS extensions,
       coalesce(given ->> 'filename', replace(given ->> 'package_name', '.', '/'), '') AS fragment,
       (given ->> 'case_sensitive') IS NOT DISTINCT FROM 'true' AS case_sensitive,
       (given ->> 'with_inferred_developers') IS DISTINCT FROM 'false' AS with_developers,
       (given ->> 'with_class_name') IS DISTINCT FROM 'false' AS with_classes
FROM (
    SELECT task_id, arguments, arguments ->> 'task_name' AS task, arguments -> 'task_arguments' AS given,
           CASE WHEN task IN ('task_permission_scan', 'task_url_extraction') THEN []
                WHEN task IN ('task_tracker_classname_scan', 'task_tracker_domain_scan') THEN ['tracker_list_name']
                WHEN task = 'task_text_search' THEN ['search_terms', 'extensions', 'filename', 'case_sensitive']
                WHEN task = 'task_code_scan' THEN
                    ['search_terms', 'package_name', 'case_sensitive', 'with_inferred_developers', 'with_class_name']
           END AS own_arguments
    FROM requests
    WHERE action_name = 'analyse_apks'
)
