WITH d AS (SELECT DISTINCT file_name, line_pos, line FROM access_log),
p AS (
  SELECT regexp_extract(line, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"',
                        ['ip', 'identd', 'user', 'time', 'request', 'status', 'bytes', 'referer', 'agent']) AS g
  FROM d
  WHERE regexp_matches(line, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"')
),
t AS (SELECT g.ip AS ip, date_trunc('hour', try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z')) AS starts_at FROM p),
hourly AS (SELECT ip, starts_at, count(*) AS requests FROM t WHERE starts_at IS NOT NULL GROUP BY ip, starts_at),
-- Every hour before, joined one by one; hours without requests have no row and count as 0.
compared AS (
  SELECT h.ip, h.starts_at, h.requests, coalesce(sum(b.requests), 0) / 24 AS usual,
         sqrt(coalesce(sum(b.requests * b.requests), 0) * 24 - coalesce(sum(b.requests), 0) ** 2) / 24 AS deviation
  FROM hourly h LEFT JOIN hourly b
    ON b.ip = h.ip AND b.starts_at < h.starts_at AND b.starts_at >= h.starts_at - INTERVAL 24 HOUR
  WHERE h.starts_at >= (SELECT min(starts_at) FROM hourly) + INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT * FROM compared WHERE requests >= 5 AND requests > usual + 3 * deviation
