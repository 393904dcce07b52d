-- Messages decoded once per position: env is the envelope object (parsed again when the
-- value is a JSON string holding JSON), or null when the value is not such an object.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, timestamp, value FROM topic_messages),
t AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM (SELECT *, try(decode(value)) AS txt FROM m)),
e AS (
  SELECT *,
         CASE WHEN json_type(j) = 'OBJECT' THEN j
              WHEN json_type(j) = 'VARCHAR' AND json_valid(j ->> '$') AND json_type(j ->> '$') = 'OBJECT'
              THEN j ->> '$' END AS env
  FROM t
),
c AS (SELECT topic, timestamp, CASE WHEN json_type(env, '$.event_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(env ->> '$.event_id' AS BIGINT)
            WHEN json_type(env, '$.event_id') = 'DOUBLE' AND TRY_CAST(env ->> '$.event_id' AS DOUBLE) = floor(TRY_CAST(env ->> '$.event_id' AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(env ->> '$.event_id' AS DOUBLE) AS BIGINT)
            WHEN json_type(env, '$.event_id') = 'VARCHAR' AND regexp_full_match(env ->> '$.event_id', '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(env ->> '$.event_id') AS BIGINT) END AS event_id FROM e WHERE env IS NOT NULL)
SELECT topic, event_id, count(*) AS positions, timezone('UTC', min(timestamp)) AS first_timestamp,
       timezone('UTC', max(timestamp)) AS last_timestamp
FROM c WHERE event_id IS NOT NULL
GROUP BY topic, event_id
HAVING count(*) >= 2
