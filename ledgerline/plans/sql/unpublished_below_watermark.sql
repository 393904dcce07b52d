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
c AS (SELECT DISTINCT topic, CASE WHEN json_type(env, '$.event_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(env ->> '$.event_id' AS BIGINT)
            WHEN json_type(env, '$.event_id') = 'DOUBLE' AND TRY_CAST(env ->> '$.event_id' AS DOUBLE) = floor(TRY_CAST(env ->> '$.event_id' AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(env ->> '$.event_id' AS DOUBLE) AS BIGINT)
            WHEN json_type(env, '$.event_id') = 'VARCHAR' AND regexp_full_match(env ->> '$.event_id', '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(env ->> '$.event_id') AS BIGINT) END AS event_id FROM e WHERE env IS NOT NULL),
w AS (SELECT source_table, max(last_processed_id) AS w FROM pipeline_watermark WHERE source_schema = 'core' GROUP BY source_table)
SELECT 'transactions' AS source_table, s.transaction_id AS id, timezone('UTC', s.created_at) AS created_at
FROM core_transactions s JOIN w ON w.source_table = 'transactions' AND s.transaction_id <= w.w
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.topic = 'core.transactions' AND c.event_id = s.transaction_id)
UNION ALL
SELECT 'payments', s.payment_id, timezone('UTC', s.created_at)
FROM core_payments s JOIN w ON w.source_table = 'payments' AND s.payment_id <= w.w
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.topic = 'core.payments' AND c.event_id = s.payment_id)
UNION ALL
SELECT 'credit', s.credit_id, timezone('UTC', s.created_at)
FROM core_credit s JOIN w ON w.source_table = 'credit' AND s.credit_id <= w.w
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.topic = 'core.credit' AND c.event_id = s.credit_id)
