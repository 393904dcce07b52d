-- Ids whose staged event (highest raw id) carries an older event time than another processed event.
WITH p AS (
  SELECT id, event_type,
         CASE WHEN json_type(payload) = 'VARCHAR' AND json_valid(payload ->> '$') THEN payload ->> '$' ELSE payload END AS env
  FROM raw_events
  WHERE processing_status = 'PROCESSED'
),
e AS (
  SELECT id, env,
         CASE WHEN event_type = 'TRANSACTION_CREATED' THEN 'transactions'
              WHEN event_type IN ('PAYMENT_CREATED', 'PAYMENT_COMPLETED') THEN 'payments'
              WHEN event_type IN ('CREDIT_REQUESTED', 'CREDIT_APPROVED') THEN 'credit' END AS entity
  FROM p
),
k AS (
  SELECT id, entity, env,
         CASE entity WHEN 'transactions' THEN '$.data.transaction_id' WHEN 'payments' THEN '$.data.payment_id'
                     ELSE '$.data.credit_id' END AS path
  FROM e WHERE entity IS NOT NULL
),
t AS (
  SELECT id AS raw_id, entity,
         CASE WHEN json_type(env, path) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(env, path) AS BIGINT)
              WHEN json_type(env, path) = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(env, path) AS DOUBLE)) AS BIGINT)
              WHEN json_type(env, path) = 'BOOLEAN' THEN CASE WHEN json_extract_string(env, path) = 'true' THEN 1 ELSE 0 END
              WHEN json_type(env, path) = 'VARCHAR' AND regexp_full_match(json_extract_string(env, path), '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(json_extract_string(env, path)) AS BIGINT) END AS bid,
         TRY_CAST(json_extract_string(env, '$.event_timestamp') AS TIMESTAMPTZ) AS ts
  FROM k
),
g AS (
  SELECT entity, bid, max(raw_id) AS winner_raw_id, max(ts) AS newest FROM t WHERE bid IS NOT NULL GROUP BY entity, bid
)
SELECT g.entity, g.bid AS id, g.winner_raw_id, timezone('UTC', t.ts) AS winner_event_timestamp,
       timezone('UTC', g.newest) AS newest_event_timestamp
FROM g JOIN t ON t.raw_id = g.winner_raw_id
WHERE t.ts < g.newest
