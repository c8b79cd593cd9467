WITH rf AS (SELECT file_name, line_pos, string_split(line, '::') AS f FROM rating_lines),
rt AS (
  SELECT file_name, line_pos, len(f) AS nf,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS rating,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS rated_at
  FROM rf
),
checked AS (
  SELECT *, CASE WHEN nf <> 4 OR user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'malformed'
                 WHEN user_id NOT BETWEEN 1 AND 6040 THEN 'user_out_of_range'
                 WHEN movie_id NOT BETWEEN 1 AND 3952 THEN 'movie_out_of_range'
                 WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END AS reason
  FROM rt
),
ratings AS (SELECT file_name, line_pos, user_id, movie_id, rating, rated_at FROM checked WHERE reason IS NULL),
latest AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, file_name, line_pos)) AS rating, max(rated_at) AS rated_at
  FROM ratings GROUP BY user_id, movie_id
),
lengths AS (SELECT movie_id, sum(rating * rating) AS squares FROM latest GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS raters, sum(a.rating * b.rating) AS products
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id
),
rated AS (
  SELECT p.movie_id, p.similar_movie_id, p.raters, round(p.products / sqrt(a.squares * b.squares), 6) AS similarity
  FROM pairs p JOIN lengths a ON a.movie_id = p.movie_id JOIN lengths b ON b.movie_id = p.similar_movie_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, raters DESC, similar_movie_id) AS rank FROM rated
),
scores AS (
  SELECT u.user_id, s.similar_movie_id AS movie_id, round(sum(CAST(s.similarity AS DECIMAL(9, 6)) * (u.rating - 3)), 6) AS score
  FROM latest u JOIN ranked s ON s.movie_id = u.movie_id AND s.rank <= 10
  GROUP BY u.user_id, s.similar_movie_id
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
  FROM scores ANTI JOIN latest USING (user_id, movie_id) WHERE score > 0
)
SELECT user_id, place AS rank, movie_id, CAST(score AS DOUBLE) AS score FROM best WHERE place <= 10
