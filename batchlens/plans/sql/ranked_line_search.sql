WITH lines AS (SELECT *, list_filter(string_split(line, ' '), lambda t: t <> '') AS tokens FROM corpus_lines),
words AS (
  SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word
  FROM (VALUES ('unto thee'), ('that he shall qorvexil')) AS q(query)
),
found AS (
  SELECT w.query, w.word, l.file_name, l.line_pos, len(l.tokens) AS length, len(list_filter(l.tokens, lambda t: t = w.word)) AS tf
  FROM lines l JOIN words w ON list_contains(l.tokens, w.word)
),
rarity AS (
  SELECT query, word, ln(1 + ((SELECT count(*) FROM lines) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
  FROM found GROUP BY query, word
),
scores AS (
  SELECT query, file_name, line_pos,
         round(sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(tokens)) FROM lines)))), 6) AS score
  FROM found JOIN rarity USING (query, word) GROUP BY query, file_name, line_pos
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, file_name, line_pos) AS rank FROM scores
)
SELECT query, rank, file_name, line_pos, line, score FROM ranked JOIN corpus_lines USING (file_name, line_pos) WHERE rank <= 10
