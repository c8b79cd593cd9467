WITH ev AS (
  SELECT file_name, line_pos, try_cast(line AS JSON) AS j FROM activity_json
  WHERE json_valid(line) AND json_type(try_cast(line AS JSON)) = 'OBJECT'
),
events AS (
  SELECT file_name, line_pos, j->>'id' AS event_id, j->>'type' AS event_type,
         TRY_CAST(j->>'created_at' AS TIMESTAMPTZ) AS created_at, j->>'actor' AS actor,
         CASE WHEN json_type(j->'actor_attributes') = 'OBJECT' THEN struct_pack(
           blog := j->'actor_attributes'->>'blog', company := j->'actor_attributes'->>'company',
           email := j->'actor_attributes'->>'email', gravatar_id := j->'actor_attributes'->>'gravatar_id',
           location := j->'actor_attributes'->>'location', login := j->'actor_attributes'->>'login',
           name := j->'actor_attributes'->>'name', type := j->'actor_attributes'->>'type') END AS actor_attributes,
         j->'repository'->>'organization' AS organization, j->'payload'->>'actor' AS payload_actor
  FROM ev
)
SELECT actor_attributes.name AS name, actor_attributes.blog AS blog FROM events
