SELECT file_name, line_pos, line FROM medal_lines WHERE line <> '' AND NOT starts_with(line, 'Athlete')
