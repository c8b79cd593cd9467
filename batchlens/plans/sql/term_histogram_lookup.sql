WITH lines AS (
  SELECT file_name, line_pos, any_value(line) AS line,
         row_number() OVER (ORDER BY file_name, line_pos) - 1 AS line_no
  FROM corpus_lines GROUP BY file_name, line_pos
),
toks AS (
  SELECT line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM lines
),
occ AS (
  SELECT line_no, unnest(t) AS token FROM toks
),
tf AS (SELECT token AS word, line_no, count(*)::BIGINT AS tf FROM occ WHERE token IN ('the', 'of', 'and') GROUP BY ALL),
h AS (SELECT word, tf, count(*)::BIGINT AS lines FROM tf GROUP BY word, tf)
SELECT word, map_from_entries(list(struct_pack(k := tf, v := lines) ORDER BY tf)) AS histogram FROM h GROUP BY word
