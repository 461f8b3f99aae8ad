SELECT subject AS line, rule FROM verdicts WHERE source = 'main' AND kind = 'domain'
