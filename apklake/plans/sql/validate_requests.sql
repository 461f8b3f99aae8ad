SELECT task_id, action_name,
       CASE WHEN required IS NULL THEN 'unknown_action'
            WHEN arguments IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(json_keys(arguments), required) THEN 'missing_arguments'
            ELSE 'accepted'
       END AS status,
       CASE WHEN status = 'missing_arguments'
            THEN list_sort(list_filter(required, lambda name: name NOT IN json_keys(arguments)))
            ELSE []
       END AS missing_keys,
       CASE WHEN status = 'accepted'
            THEN list_sort(list_filter(
                     list_distinct(json_keys(arguments)),
                     lambda name: action_name <> 'query_googleplay' OR name <> 'automatic_apk_retrieval'))
            ELSE []
       END AS passed_keys
FROM requests
LEFT JOIN (
    VALUES ('query_googleplay', ['query_method', 'query_json_string']),
           ('retrieve_apk', ['appid']),
           ('convert_and_move_apk', ['apk_filename']),
           ('analyse_apks', ['task_name', 'task_arguments'])
) AS actions (action_name, required) USING (action_name)
