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
r AS (
  SELECT topic, "partition", "offset", env ->> '$.event_type' AS event_type,
         CASE env ->> '$.event_type' WHEN 'TRANSACTION_CREATED' THEN 'transactions'
              WHEN 'PAYMENT_CREATED' THEN 'payments' WHEN 'PAYMENT_COMPLETED' THEN 'payments'
              WHEN 'CREDIT_REQUESTED' THEN 'credit' WHEN 'CREDIT_APPROVED' THEN 'credit' END AS routed_entity
  FROM e WHERE env IS NOT NULL AND json_type(env, '$.event_type') = 'VARCHAR'
)
SELECT topic, "partition", "offset", event_type, routed_entity
FROM r WHERE routed_entity IS NOT NULL AND topic <> 'core.' || routed_entity
