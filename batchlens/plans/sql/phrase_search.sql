WITH phrases AS (SELECT phrase, string_split(phrase, ' ') AS words FROM (VALUES ('of the'), ('and of the'), ('the the'), ('the qorvexil')) AS t(phrase)),
lines AS (SELECT file_name, line_pos, line, list_filter(string_split(line, ' '), lambda x: x <> '') AS tokens FROM corpus_lines),
hits AS (
  SELECT phrase, file_name, line_pos, line,
         list_filter(range(len(tokens)), lambda i: tokens[i + 1:i + len(words)] = words) AS positions
  FROM lines, phrases
)
SELECT phrase, file_name, line_pos, line, positions FROM hits WHERE len(positions) > 0
