WITH valid_posts AS (
  WITH rows AS (
    SELECT file_name, line_pos, line FROM forum_dump
    WHERE regexp_matches(line, '^\s*<row\b') AND regexp_matches(line, '/>\s*$')
      AND string_split(file_name, '/')[-1] = 'Posts.xml'
  ),
  raw AS (
    SELECT file_name, line_pos,
           CASE WHEN regexp_matches(line, '\sId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Id,
           CASE WHEN regexp_matches(line, '\sPostTypeId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sPostTypeId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_PostTypeId,
           CASE WHEN regexp_matches(line, '\sCreationDate="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sCreationDate="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_CreationDate,
           CASE WHEN regexp_matches(line, '\sAcceptedAnswerId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sAcceptedAnswerId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_AcceptedAnswerId,
           CASE WHEN regexp_matches(line, '\sScore="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sScore="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Score,
           CASE WHEN regexp_matches(line, '\sViewCount="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sViewCount="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_ViewCount,
           CASE WHEN regexp_matches(line, '\sAnswerCount="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sAnswerCount="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_AnswerCount,
           CASE WHEN regexp_matches(line, '\sCommentCount="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sCommentCount="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_CommentCount,
           CASE WHEN regexp_matches(line, '\sFavoriteCount="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sFavoriteCount="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_FavoriteCount,
           CASE WHEN regexp_matches(line, '\sBody="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sBody="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Body,
           CASE WHEN regexp_matches(line, '\sTags="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sTags="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Tags
    FROM rows
  )
  SELECT file_name, line_pos,
         CASE WHEN regexp_full_match(r_Id, '-?[0-9]+') THEN TRY_CAST(r_Id AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(r_PostTypeId, '-?[0-9]+') THEN TRY_CAST(r_PostTypeId AS BIGINT) END AS post_type_id,
         CASE WHEN regexp_full_match(r_CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r_CreationDate, '%Y-%m-%dT%H:%M:%S.%g') END AS creation_date,
         CASE WHEN r_AcceptedAnswerId IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(r_AcceptedAnswerId, '-?[0-9]+') THEN TRY_CAST(r_AcceptedAnswerId AS BIGINT) END END AS accepted_answer_id,
         CASE WHEN r_Score IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(r_Score, '-?[0-9]+') THEN TRY_CAST(r_Score AS BIGINT) END END AS score,
         CASE WHEN r_ViewCount IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(r_ViewCount, '-?[0-9]+') THEN TRY_CAST(r_ViewCount AS BIGINT) END END AS view_count,
         CASE WHEN r_AnswerCount IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(r_AnswerCount, '-?[0-9]+') THEN TRY_CAST(r_AnswerCount AS BIGINT) END END AS answer_count,
         CASE WHEN r_CommentCount IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(r_CommentCount, '-?[0-9]+') THEN TRY_CAST(r_CommentCount AS BIGINT) END END AS comment_count,
         CASE WHEN r_FavoriteCount IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(r_FavoriteCount, '-?[0-9]+') THEN TRY_CAST(r_FavoriteCount AS BIGINT) END END AS favorite_count,
         CASE WHEN r_Body IS NULL THEN '' ELSE r_Body END AS body,
         CASE WHEN r_Tags IS NULL THEN '' ELSE r_Tags END AS tags
  FROM raw
  WHERE r_Id IS NOT NULL AND (CASE WHEN regexp_full_match(r_Id, '-?[0-9]+') THEN TRY_CAST(r_Id AS BIGINT) END) IS NOT NULL
    AND r_PostTypeId IS NOT NULL AND (CASE WHEN regexp_full_match(r_PostTypeId, '-?[0-9]+') THEN TRY_CAST(r_PostTypeId AS BIGINT) END) IS NOT NULL
    AND r_CreationDate IS NOT NULL AND (CASE WHEN regexp_full_match(r_CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r_CreationDate, '%Y-%m-%dT%H:%M:%S.%g') END) IS NOT NULL
    AND (r_AcceptedAnswerId IS NULL OR (CASE WHEN regexp_full_match(r_AcceptedAnswerId, '-?[0-9]+') THEN TRY_CAST(r_AcceptedAnswerId AS BIGINT) END) IS NOT NULL)
    AND (r_Score IS NULL OR (CASE WHEN regexp_full_match(r_Score, '-?[0-9]+') THEN TRY_CAST(r_Score AS BIGINT) END) IS NOT NULL)
    AND (r_ViewCount IS NULL OR (CASE WHEN regexp_full_match(r_ViewCount, '-?[0-9]+') THEN TRY_CAST(r_ViewCount AS BIGINT) END) IS NOT NULL)
    AND (r_AnswerCount IS NULL OR (CASE WHEN regexp_full_match(r_AnswerCount, '-?[0-9]+') THEN TRY_CAST(r_AnswerCount AS BIGINT) END) IS NOT NULL)
    AND (r_CommentCount IS NULL OR (CASE WHEN regexp_full_match(r_CommentCount, '-?[0-9]+') THEN TRY_CAST(r_CommentCount AS BIGINT) END) IS NOT NULL)
    AND (r_FavoriteCount IS NULL OR (CASE WHEN regexp_full_match(r_FavoriteCount, '-?[0-9]+') THEN TRY_CAST(r_FavoriteCount AS BIGINT) END) IS NOT NULL)
    AND (r_Body IS NULL OR (r_Body) IS NOT NULL)
    AND (r_Tags IS NULL OR (r_Tags) IS NOT NULL)
),
posts AS (
  SELECT p.*,
         TRY_CAST(nullif(regexp_extract(f.line, '\sParentId="(-?[0-9]+)"', 1), '') AS BIGINT) AS parent_id
  FROM valid_posts p JOIN (SELECT DISTINCT * FROM forum_dump) f USING (file_name, line_pos)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_pos DESC) = 1
),
questions AS (
  SELECT q.id AS question_id, any_value(q.tags) AS tags, count(a.id) AS answers,
         coalesce(bool_or(a.id = q.accepted_answer_id), false) AS has_accepted
  FROM posts q LEFT JOIN posts a ON a.parent_id = q.id AND a.post_type_id = 2
  WHERE q.post_type_id = 1 GROUP BY q.id
)
SELECT question_id, answers, has_accepted FROM questions
