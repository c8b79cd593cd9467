WITH vf AS (SELECT file_name, line_pos, string_split(line, '::') AS f FROM viewer_lines),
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
SELECT * FROM viewers
