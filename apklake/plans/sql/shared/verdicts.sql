-- Every usable rule is tried on every distinct string; the strings that a list admits remain.
SELECT source, kind, subject,
       list(priority ORDER BY priority) FILTER (found) AS priorities,
       arg_min(rule, priority) FILTER (found) AS rule,
       coalesce(arg_min(tracker, priority) FILTER (found), '(not detected for None)') AS tracker
FROM (
    SELECT *,
           regexp_full_match(rule, '[\w.-]+') AS is_plain,
           CASE WHEN kind = 'class' AND is_plain THEN starts_with(subject, rule)
                WHEN kind = 'class' THEN regexp_matches(subject, '^(' || pattern || ')')
                WHEN NOT contains(rule, '.') THEN false
                WHEN is_plain THEN contains(lower(subject), rule)
                ELSE regexp_matches(lower(subject), pattern)
           END AS admits,
           CASE WHEN is_regex THEN regexp_matches(lower(subject), lower(pattern))
                ELSE contains(lower(subject), lower(rule))
           END AS found
    FROM (
        SELECT 'class' AS kind, class_name AS subject FROM smali
        UNION
        SELECT 'domain', line FROM code_lines WHERE contains(line, 'const-string') AND contains(line, 'http')
    )
    JOIN rules USING (kind)
    WHERE usable
)
GROUP BY ALL
HAVING bool_or(admits)
