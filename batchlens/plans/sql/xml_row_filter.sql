SELECT file_name, line_pos, line FROM forum_dump WHERE regexp_matches(line, '^\s*<row\b')
