SELECT DISTINCT *,
       CASE WHEN json_valid(arguments_json)
            THEN CASE WHEN json_type(arguments_json) = 'OBJECT' THEN arguments_json::JSON END
       END AS arguments
FROM service_tasks
