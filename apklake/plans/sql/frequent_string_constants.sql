SELECT regexp_extract(line, '"(.*)"', 1) AS string_value, count(*) AS occurrences
FROM (SELECT DISTINCT * FROM code_lines WHERE contains(line, 'const-string') AND line LIKE '%"%"%')
GROUP BY 1
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
