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
ratings AS (SELECT file_name, line_pos, user_id, movie_id, rating, rated_at FROM checked WHERE reason IS NULL)
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
