WITH lines AS (
  SELECT file_name, line_pos, any_value(line) AS line,
         row_number() OVER (ORDER BY file_name, line_pos) - 1 AS line_no
  FROM corpus_lines GROUP BY file_name, line_pos
),
toks AS (
  SELECT line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM lines
),
pairs AS (
  SELECT w[1] AS w1, w[2] AS w2 FROM (
    SELECT unnest(list_transform(generate_series(1, len(t) - 1), lambda i: [t[i], t[i + 1]])) AS w FROM toks)
),
counts AS (SELECT w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2)
SELECT w1, w2, n FROM counts
