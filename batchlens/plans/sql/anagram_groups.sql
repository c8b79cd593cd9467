WITH w AS (
  SELECT DISTINCT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM word_list
),
k AS (SELECT list_aggr(list_sort(string_split(word, '')), 'string_agg', '') AS key, word FROM w WHERE word <> '')
SELECT key, list(word ORDER BY word) AS words FROM k GROUP BY key HAVING count(*) >= 2
