WITH valid_users AS (
  WITH rows AS (
    SELECT file_name, line_pos, line FROM forum_dump
    WHERE regexp_matches(line, '^\s*<row\b') AND regexp_matches(line, '/>\s*$')
      AND string_split(file_name, '/')[-1] = 'Users.xml'
  ),
  raw AS (
    SELECT file_name, line_pos,
           CASE WHEN regexp_matches(line, '\sId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Id,
           CASE WHEN regexp_matches(line, '\sReputation="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sReputation="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Reputation,
           CASE WHEN regexp_matches(line, '\sCreationDate="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sCreationDate="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_CreationDate,
           CASE WHEN regexp_matches(line, '\sDisplayName="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sDisplayName="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_DisplayName,
           CASE WHEN regexp_matches(line, '\sLastAccessDate="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sLastAccessDate="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_LastAccessDate,
           CASE WHEN regexp_matches(line, '\sWebsiteUrl="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sWebsiteUrl="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_WebsiteUrl,
           CASE WHEN regexp_matches(line, '\sLocation="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sLocation="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Location,
           CASE WHEN regexp_matches(line, '\sAboutMe="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sAboutMe="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_AboutMe,
           CASE WHEN regexp_matches(line, '\sViews="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sViews="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_Views,
           CASE WHEN regexp_matches(line, '\sUpVotes="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sUpVotes="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_UpVotes,
           CASE WHEN regexp_matches(line, '\sDownVotes="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sDownVotes="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_DownVotes,
           CASE WHEN regexp_matches(line, '\sAccountId="') THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sAccountId="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&#xD;', chr(13)), '&#x9;', chr(9)), '&#10;', chr(10)), '&amp;', '&') END AS r_AccountId
    FROM rows
  )
  SELECT file_name, line_pos,
         CASE WHEN regexp_full_match(r_Id, '-?[0-9]+') THEN TRY_CAST(r_Id AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(r_Reputation, '-?[0-9]+') THEN TRY_CAST(r_Reputation AS BIGINT) END AS reputation,
         CASE WHEN regexp_full_match(r_CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r_CreationDate, '%Y-%m-%dT%H:%M:%S.%g') END AS creation_date,
         r_DisplayName AS display_name,
         CASE WHEN regexp_full_match(r_LastAccessDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r_LastAccessDate, '%Y-%m-%dT%H:%M:%S.%g') END AS last_access_date,
         CASE WHEN r_WebsiteUrl IS NULL THEN NULL ELSE r_WebsiteUrl END AS website_url,
         CASE WHEN r_Location IS NULL THEN NULL ELSE r_Location END AS location,
         CASE WHEN r_AboutMe IS NULL THEN NULL ELSE r_AboutMe END AS about_me,
         CASE WHEN regexp_full_match(r_Views, '-?[0-9]+') THEN TRY_CAST(r_Views AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(r_UpVotes, '-?[0-9]+') THEN TRY_CAST(r_UpVotes AS BIGINT) END AS up_votes,
         CASE WHEN regexp_full_match(r_DownVotes, '-?[0-9]+') THEN TRY_CAST(r_DownVotes AS BIGINT) END AS down_votes,
         CASE WHEN regexp_full_match(r_AccountId, '-?[0-9]+') THEN TRY_CAST(r_AccountId AS BIGINT) END AS account_id
  FROM raw
  WHERE r_Id IS NOT NULL AND (CASE WHEN regexp_full_match(r_Id, '-?[0-9]+') THEN TRY_CAST(r_Id AS BIGINT) END) IS NOT NULL
    AND r_Reputation IS NOT NULL AND (CASE WHEN regexp_full_match(r_Reputation, '-?[0-9]+') THEN TRY_CAST(r_Reputation AS BIGINT) END) IS NOT NULL
    AND r_CreationDate IS NOT NULL AND (CASE WHEN regexp_full_match(r_CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r_CreationDate, '%Y-%m-%dT%H:%M:%S.%g') END) IS NOT NULL
    AND r_DisplayName IS NOT NULL AND (r_DisplayName) IS NOT NULL
    AND r_LastAccessDate IS NOT NULL AND (CASE WHEN regexp_full_match(r_LastAccessDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r_LastAccessDate, '%Y-%m-%dT%H:%M:%S.%g') END) IS NOT NULL
    AND (r_WebsiteUrl IS NULL OR (r_WebsiteUrl) IS NOT NULL)
    AND (r_Location IS NULL OR (r_Location) IS NOT NULL)
    AND (r_AboutMe IS NULL OR (r_AboutMe) IS NOT NULL)
    AND r_Views IS NOT NULL AND (CASE WHEN regexp_full_match(r_Views, '-?[0-9]+') THEN TRY_CAST(r_Views AS BIGINT) END) IS NOT NULL
    AND r_UpVotes IS NOT NULL AND (CASE WHEN regexp_full_match(r_UpVotes, '-?[0-9]+') THEN TRY_CAST(r_UpVotes AS BIGINT) END) IS NOT NULL
    AND r_DownVotes IS NOT NULL AND (CASE WHEN regexp_full_match(r_DownVotes, '-?[0-9]+') THEN TRY_CAST(r_DownVotes AS BIGINT) END) IS NOT NULL
    AND r_AccountId IS NOT NULL AND (CASE WHEN regexp_full_match(r_AccountId, '-?[0-9]+') THEN TRY_CAST(r_AccountId AS BIGINT) END) IS NOT NULL
),
valid_posts AS (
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
valid_comments AS (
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
),
valid_badges AS (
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
),
users AS (SELECT * FROM valid_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_pos DESC) = 1),
posts AS (
  SELECT p.id, p.post_type_id,
         TRY_CAST(nullif(regexp_extract(f.line, '\sOwnerUserId="(-?[0-9]+)"', 1), '') AS BIGINT) AS user_id
  FROM valid_posts p JOIN (SELECT DISTINCT * FROM forum_dump) f USING (file_name, line_pos)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_pos DESC) = 1
),
comments AS (SELECT * FROM valid_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_pos DESC) = 1),
badges AS (SELECT * FROM valid_badges QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_pos DESC) = 1),
known AS (
  SELECT id AS user_id FROM users UNION SELECT user_id FROM posts UNION SELECT user_id FROM comments UNION SELECT user_id FROM badges
)
SELECT k.user_id, u.display_name, u.reputation,
       (SELECT count(*) FROM posts p WHERE p.user_id = k.user_id AND post_type_id = 1) AS questions,
       (SELECT count(*) FROM posts p WHERE p.user_id = k.user_id AND post_type_id = 2) AS answers,
       (SELECT count(*) FROM comments c WHERE c.user_id = k.user_id) AS comments,
       (SELECT count(*) FROM badges b WHERE b.user_id = k.user_id) AS badges
FROM known k LEFT JOIN users u ON u.id = k.user_id WHERE k.user_id IS NOT NULL
