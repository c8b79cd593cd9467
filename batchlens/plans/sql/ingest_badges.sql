WITH rows AS (
  SELECT file_name, line_pos, line FROM forum_dump
  WHERE regexp_matches(line, '^\s*<row\b') AND regexp_matches(line, '/>\s*$')
    AND string_split(file_name, '/')[-1] = 'Badges.xml'
),
raw AS (
  SELECT file_name, line_pos,
         CASE WHEN regexp_matches(line, '\sId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Id,
         CASE WHEN regexp_matches(line, '\sName="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sName="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Name,
         CASE WHEN regexp_matches(line, '\sUserId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sUserId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_UserId
  FROM rows
)
SELECT file_name, line_pos,
       CASE WHEN regexp_full_match(r_Id, '-?[0-9]+') THEN TRY_CAST(r_Id AS BIGINT) END AS id,
       r_Name AS name,
       CASE WHEN regexp_full_match(r_UserId, '-?[0-9]+') THEN TRY_CAST(r_UserId AS BIGINT) END AS user_id
FROM raw
WHERE r_Id IS NOT NULL AND (CASE WHEN regexp_full_match(r_Id, '-?[0-9]+') THEN TRY_CAST(r_Id AS BIGINT) END) IS NOT NULL
  AND r_Name IS NOT NULL AND (r_Name) IS NOT NULL
  AND r_UserId IS NOT NULL AND (CASE WHEN regexp_full_match(r_UserId, '-?[0-9]+') THEN TRY_CAST(r_UserId AS BIGINT) END) IS NOT NULL
