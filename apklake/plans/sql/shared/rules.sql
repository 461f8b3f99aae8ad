SELECT source, kind, rule, name AS tracker,
       row_number() OVER (PARTITION BY source, kind ORDER BY list_pos, rule_pos) AS priority,
       replace(rule, '.', '\.') AS pattern,
       contains(rule, '..') OR regexp_matches(rule, '[*\\?{}\[\]+^$=>!&]') AS is_regex,
       try(regexp_matches('', replace(rule, '.', '\.'))) IS NOT NULL AS usable
FROM (
    SELECT *
    FROM (
        SELECT source, list_pos, name, 'domain' AS kind,
               unnest(domain_names) AS rule, generate_subscripts(domain_names, 1) AS rule_pos
        FROM trackers
        UNION ALL
        SELECT source, list_pos, name, 'class', unnest(class_signatures), generate_subscripts(class_signatures, 1)
        FROM trackers
    )
    WHERE name IS NOT NULL AND source IS NOT NULL AND rule <> ''
    QUALIFY row_number() OVER (PARTITION BY source, kind, rule ORDER BY list_pos, rule_pos) = 1
)
