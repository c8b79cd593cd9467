WITH body AS (
  SELECT file_name, line_pos, line, string_split(line, ',') AS f
  FROM medal_lines WHERE line <> '' AND NOT starts_with(line, 'Athlete')
),
typed AS (
  SELECT file_name, line_pos, f[1] AS name, f[2] AS country,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS year,
         f[4] AS category,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS gold,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS silver,
         CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS bronze,
         CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS total,
         len(f) AS nf
  FROM body
),
medals AS (
  SELECT * EXCLUDE (nf) FROM typed
  WHERE nf = 8 AND year IS NOT NULL AND gold IS NOT NULL AND silver IS NOT NULL
    AND bronze IS NOT NULL AND total IS NOT NULL
)
SELECT country, sum(gold)::BIGINT AS gold, sum(silver)::BIGINT AS silver, sum(bronze)::BIGINT AS bronze,
       sum(total)::BIGINT AS total, count(*) FILTER (WHERE total <> gold::BIGINT + silver + bronze)::BIGINT AS mismatched
FROM medals GROUP BY country
