WITH mf AS (SELECT file_name, line_pos, string_split(line, '::') AS f FROM movie_lines),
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
)
SELECT * FROM movies
