SELECT * FROM code_lines WHERE contains(lower(line), 'invoke-virtual') AND contains(lower(line), 'getdeviceid')
