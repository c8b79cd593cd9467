WITH vf AS (SELECT file_name, line_pos, string_split(line, ',') AS f FROM fleet_vehicles),
vehicles AS (
  SELECT file_name, line_pos,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS vehicle_id,
         f[2] AS name, f[3] AS state,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS service_interval,
         len(f) AS nf
  FROM vf
),
uf AS (SELECT file_name, line_pos, string_split(line, ',') AS f FROM fleet_usage),
usage AS (
  SELECT file_name, line_pos,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS vehicle_id,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS usage_rate,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS current_usage,
         CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE) END AS capture_date,
         len(f) AS nf
  FROM uf
),
v AS (SELECT * EXCLUDE (nf) FROM vehicles WHERE nf = 4 AND vehicle_id IS NOT NULL AND service_interval IS NOT NULL),
u AS (SELECT * EXCLUDE (nf) FROM usage WHERE nf = 4 AND vehicle_id IS NOT NULL AND usage_rate IS NOT NULL
        AND current_usage IS NOT NULL AND capture_date IS NOT NULL),
j AS (SELECT v.vehicle_id, v.name, v.state, v.service_interval, u.usage_rate, u.current_usage, u.capture_date
      FROM v JOIN u USING (vehicle_id))
SELECT vehicle_id, arg_max(name, (file_name, line_pos)) AS name, arg_max(state, (file_name, line_pos)) AS state,
       arg_max(service_interval, (file_name, line_pos)) AS service_interval
FROM v GROUP BY vehicle_id
