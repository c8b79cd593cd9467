WITH toks AS (
  SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS tok
  FROM (SELECT DISTINCT file_name, line_pos, line FROM corpus_lines)
),
w AS (SELECT DISTINCT regexp_replace(tok, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM toks),
k AS (SELECT list_aggr(list_sort(string_split(word, '')), 'string_agg', '') AS key, word FROM w WHERE word <> '')
SELECT key, list(word ORDER BY word) AS words FROM k GROUP BY key HAVING count(*) >= 2
