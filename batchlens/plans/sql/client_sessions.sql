WITH d AS (SELECT DISTINCT file_name, line_pos, line FROM access_log),
p AS (
  SELECT file_name, line_pos, line,
         regexp_matches(line, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"') AS matched,
         regexp_extract(line, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"',
                        ['ip', 'identd', 'user', 'time', 'request', 'status', 'bytes', 'referer', 'agent']) AS g
  FROM d
),
t AS (
  SELECT file_name, line_pos, matched,
         CASE WHEN matched THEN g.ip END AS ip, CASE WHEN matched THEN g.identd END AS identd,
         CASE WHEN matched THEN g.user END AS "user", CASE WHEN matched THEN g.time END AS time,
         CASE WHEN matched THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') END AS event_time,
         CASE WHEN matched THEN g.request END AS request,
         CASE WHEN matched THEN TRY_CAST(g.status AS INTEGER) END AS status,
         CASE WHEN NOT matched THEN NULL WHEN regexp_full_match(g.bytes, '-+') THEN 0::BIGINT
              WHEN regexp_full_match(g.bytes, '[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
         CASE WHEN matched THEN g.referer END AS referer, CASE WHEN matched THEN g.agent END AS agent
  FROM p
),
requests AS (
  SELECT ip, event_time, coalesce(bytes, 0) AS bytes, row_number() OVER (PARTITION BY ip ORDER BY event_time) AS n,
         lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS previous
  FROM t WHERE matched AND event_time IS NOT NULL
),
visits AS (
  SELECT ip, event_time, bytes,
         count_if(previous IS NULL OR event_time - previous > INTERVAL 30 MINUTE) OVER (PARTITION BY ip ORDER BY n) AS visit
  FROM requests
)
SELECT ip, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS requests, sum(bytes) AS bytes
FROM visits GROUP BY ip, visit
