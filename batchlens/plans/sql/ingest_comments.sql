WITH rows AS (
  SELECT file_name, line_pos, line FROM forum_dump
  WHERE regexp_matches(line, '^\s*<row\b') AND regexp_matches(line, '/>\s*$')
    AND string_split(file_name, '/')[-1] = 'Comments.xml'
),
raw AS (
  SELECT file_name, line_pos,
         CASE WHEN regexp_matches(line, '\sId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Id,
         CASE WHEN regexp_matches(line, '\sPostId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sPostId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_PostId,
         CASE WHEN regexp_matches(line, '\sScore="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sScore="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Score,
         CASE WHEN regexp_matches(line, '\sText="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sText="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Text,
         CASE WHEN regexp_matches(line, '\sCreationDate="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sCreationDate="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_CreationDate,
         CASE WHEN regexp_matches(line, '\sUserId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sUserId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_UserId
  FROM rows
)
SELECT file_name, line_pos,
       CASE WHEN regexp_full_match(r_Id, '-?[0-9]+') THEN TRY_CAST(r_Id AS BIGINT) END AS id,
       CASE WHEN r_PostId IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(r_PostId, '-?[0-9]+') THEN TRY_CAST(r_PostId AS BIGINT) END END AS post_id,
       CASE WHEN r_Score IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(r_Score, '-?[0-9]+') THEN TRY_CAST(r_Score AS BIGINT) END END AS score,
       CASE WHEN r_Text IS NULL THEN '' ELSE r_Text END AS text,
       CASE WHEN regexp_full_match(r_CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r_CreationDate, '%Y-%m-%dT%H:%M:%S.%g') END AS creation_date,
       CASE WHEN r_UserId IS NULL THEN NULL ELSE CASE WHEN regexp_full_match(r_UserId, '-?[0-9]+') THEN TRY_CAST(r_UserId AS BIGINT) END END AS user_id
FROM raw
WHERE r_Id IS NOT NULL AND (CASE WHEN regexp_full_match(r_Id, '-?[0-9]+') THEN TRY_CAST(r_Id AS BIGINT) END) IS NOT NULL
  AND (r_PostId IS NULL OR (CASE WHEN regexp_full_match(r_PostId, '-?[0-9]+') THEN TRY_CAST(r_PostId AS BIGINT) END) IS NOT NULL)
  AND (r_Score IS NULL OR (CASE WHEN regexp_full_match(r_Score, '-?[0-9]+') THEN TRY_CAST(r_Score AS BIGINT) END) IS NOT NULL)
  AND (r_Text IS NULL OR (r_Text) IS NOT NULL)
  AND r_CreationDate IS NOT NULL AND (CASE WHEN regexp_full_match(r_CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r_CreationDate, '%Y-%m-%dT%H:%M:%S.%g') END) IS NOT NULL
  AND (r_UserId IS NULL OR (CASE WHEN regexp_full_match(r_UserId, '-?[0-9]+') THEN TRY_CAST(r_UserId AS BIGINT) END) IS NOT NULL)
