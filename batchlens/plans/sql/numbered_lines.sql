WITH lines AS (
  SELECT file_name, line_pos, any_value(line) AS line,
         row_number() OVER (ORDER BY file_name, line_pos) - 1 AS line_no
  FROM corpus_lines GROUP BY file_name, line_pos
),
toks AS (
  SELECT line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM lines
)
SELECT file_name, line_pos, line_no::BIGINT AS line_no, line FROM lines
