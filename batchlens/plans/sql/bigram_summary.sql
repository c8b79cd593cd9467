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
counts AS (SELECT w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2),
v AS (SELECT count(DISTINCT x)::BIGINT AS vocabulary FROM (SELECT unnest(t) AS x FROM toks)),
s AS (SELECT coalesce(sum(n), 0)::BIGINT AS occurrences, count(*)::BIGINT AS distinct_pairs,
             count(*) FILTER (WHERE n = 1)::BIGINT AS singletons FROM counts),
top AS (SELECT coalesce(sum(n), 0)::BIGINT AS top10_sum FROM (SELECT n FROM counts ORDER BY n DESC LIMIT 10))
SELECT occurrences, distinct_pairs, singletons, top10_sum,
       top10_sum::DOUBLE / nullif(occurrences, 0)::DOUBLE AS top_share, vocabulary,
       distinct_pairs::DOUBLE / nullif(vocabulary::DOUBLE * vocabulary::DOUBLE, 0) AS density
FROM s, top, v
