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
