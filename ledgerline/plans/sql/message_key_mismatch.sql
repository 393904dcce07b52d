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
k AS (
  SELECT topic, "partition", "offset", try(decode(key)) AS message_key, env,
         CASE topic WHEN 'core.transactions' THEN '$.data.account_id' WHEN 'core.payments' THEN '$.data.debtor_account' ELSE '$.data.customer_id' END AS path
  FROM e
  WHERE env IS NOT NULL AND json_type(env, '$.data') = 'OBJECT'
    AND topic IN ('core.transactions', 'core.payments', 'core.credit')
),
d AS (
  SELECT topic, "partition", "offset", message_key,
         CASE WHEN json_type(env, path) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(env, path) AS BIGINT)
              WHEN json_type(env, path) = 'DOUBLE' AND TRY_CAST(json_extract_string(env, path) AS DOUBLE) = floor(TRY_CAST(json_extract_string(env, path) AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(json_extract_string(env, path) AS DOUBLE) AS BIGINT)
              WHEN json_type(env, path) = 'VARCHAR' AND regexp_full_match(json_extract_string(env, path), '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(json_extract_string(env, path)) AS BIGINT) END AS data_key
  FROM k
)
SELECT topic, "partition", "offset", message_key, data_key
FROM d
WHERE message_key IS NULL OR data_key IS NULL OR message_key <> CAST(data_key AS VARCHAR)
