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
)
SELECT line_no::BIGINT AS line_no, token_pos::INTEGER AS token_pos, token FROM occ
