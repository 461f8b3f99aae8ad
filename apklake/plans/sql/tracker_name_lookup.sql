SELECT subject AS class_name, rule, tracker FROM verdicts WHERE source = 'main' AND kind = 'class'
