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
mf AS (SELECT file_name, line_pos, string_split(line, '::') AS f FROM movie_lines),
mt AS (
  SELECT file_name, line_pos, len(f) AS nf,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(f[2], '(?s)(.*)\s\((\d+)\)') THEN regexp_extract(f[2], '(?s)^(.*)\s\((\d+)\)$', 1) ELSE f[2] END AS title,
         CASE WHEN regexp_full_match(f[2], '(?s)(.*)\s\((\d+)\)') THEN TRY_CAST(regexp_extract(f[2], '(?s)^(.*)\s\((\d+)\)$', 2) AS INTEGER) END AS year,
         string_split(f[3], '|') AS g
  FROM mf
),
movies AS (
  SELECT file_name, line_pos, movie_id, title, year,
         list_sort(list_distinct(list_transform(g, lambda x: CASE x WHEN 'Children''s' THEN 'Children'
                   WHEN 'Film-Noir' THEN 'FilmNoir' WHEN 'Sci-Fi' THEN 'SciFi' ELSE x END))) AS genres
  FROM mt
  WHERE nf = 3 AND movie_id IS NOT NULL AND list_bool_and(list_transform(g, lambda x: x IN ('Action', 'Adventure',
        'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror',
        'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western')))
),
vf AS (SELECT file_name, line_pos, string_split(line, '::') AS f FROM viewer_lines),
viewers AS (
  SELECT file_name, line_pos, user_id, gender, age, occupation, zip FROM (
    SELECT file_name, line_pos, len(f) AS nf,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
           f[2] AS gender,
           CASE f[3] WHEN '1' THEN 'Under 18' WHEN '18' THEN '18-24' WHEN '25' THEN '25-34' WHEN '35' THEN '35-44'
                     WHEN '45' THEN '45-49' WHEN '50' THEN '50-55' WHEN '56' THEN '56+' END AS age,
           ['other or not specified', 'academic/educator', 'artist', 'clerical/admin', 'college/grad student',
            'customer service', 'doctor/health care', 'executive/managerial', 'farmer', 'homemaker', 'K-12 student',
            'lawyer', 'programmer', 'retired', 'sales/marketing', 'scientist', 'self-employed', 'technician/engineer',
            'tradesman/craftsman', 'unemployed', 'writer'][CASE WHEN regexp_full_match(f[4], '0|[1-9][0-9]?')
                                                              THEN TRY_CAST(f[4] AS INTEGER) + 1 END] AS occupation,
           f[5] AS zip
    FROM vf)
  WHERE nf = 5 AND user_id IS NOT NULL AND gender IN ('M', 'F') AND age IS NOT NULL AND occupation IS NOT NULL
)
SELECT age, genre, count(*)::BIGINT AS ratings, avg(rating)::DOUBLE AS mean_rating
FROM (SELECT v.age, r.rating, unnest(m.genres) AS genre
      FROM ratings r JOIN movies m USING (movie_id) JOIN viewers v USING (user_id))
GROUP BY age, genre
