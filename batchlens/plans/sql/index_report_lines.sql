WITH lines AS (
  SELECT file_name, line_pos, any_value(line) AS line,
         row_number() OVER (ORDER BY file_name, line_pos) - 1 AS line_no
  FROM corpus_lines GROUP BY file_name, line_pos
),
toks AS (
  SELECT line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM lines
),
occ AS (
  SELECT line_no, unnest(generate_series(0, len(t) - 1)) AS token_pos, unnest(t) AS token FROM toks
),
tf AS (SELECT token AS word, line_no::BIGINT AS line_no, count(*)::BIGINT AS tf FROM occ GROUP BY token, line_no)
SELECT word, word || chr(9) || count(*)::VARCHAR || chr(9)
       || string_agg('(' || line_no::VARCHAR || ',' || tf::VARCHAR || ')', ',' ORDER BY line_no) AS report
FROM tf GROUP BY word
