SELECT code_lines.*, source, priorities, rule, tracker
FROM code_lines
JOIN verdicts ON kind = 'domain' AND subject = line
