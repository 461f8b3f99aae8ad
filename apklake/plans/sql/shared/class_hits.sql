SELECT smali.* EXCLUDE (content_text), source, priorities, rule, tracker
FROM smali
JOIN verdicts ON kind = 'class' AND subject = class_name
