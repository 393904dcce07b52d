-- Every topic message and raw event with the source id it carries: event_id, or the id in its data when that is missing.
WITH texts AS (
  SELECT topic, try(decode(value)) AS txt, timestamp AS sent_at, NULL AS raw_id, NULL AS status, NULL AS message FROM topic_messages
  UNION ALL
  SELECT kafka_topic, payload, NULL, id, processing_status, error_message FROM raw_events
),
parsed AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM texts),
envelopes AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j
                 WHEN json_type(j) = 'VARCHAR' AND json_valid(j ->> '$') AND json_type(j ->> '$') = 'OBJECT' THEN j ->> '$' END AS env
  FROM parsed
),
fields AS (
  SELECT *, CASE WHEN coalesce(env ->> '$.event_id', '') <> '' THEN env -> '$.event_id'
                 WHEN topic = 'core.transactions' THEN env -> '$.data.transaction_id'
                 WHEN topic = 'core.payments' THEN env -> '$.data.payment_id'
                 WHEN topic = 'core.credit' THEN env -> '$.data.credit_id' END AS f
  FROM envelopes WHERE env IS NOT NULL
),
carried AS (
  SELECT *, CASE WHEN json_type(f) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(f ->> '$' AS BIGINT)
                 WHEN json_type(f) = 'DOUBLE' AND TRY_CAST(f ->> '$' AS DOUBLE) = floor(TRY_CAST(f ->> '$' AS DOUBLE)) THEN TRY_CAST(TRY_CAST(f ->> '$' AS DOUBLE) AS BIGINT)
                 WHEN json_type(f) = 'VARCHAR' AND regexp_full_match(f ->> '$', '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(f ->> '$') AS BIGINT) END AS id
  FROM fields
),
seen AS (
  SELECT topic, id, min(sent_at) AS published_at, bool_or(status = 'NEW') AS pending, bool_or(status = 'ERROR') AS failed,
         arg_max_null(message, raw_id) FILTER (WHERE status = 'ERROR') AS message
  FROM carried WHERE id IS NOT NULL GROUP BY ALL
),
sources AS (
  SELECT 'transactions' AS source_table, transaction_id AS id FROM core_transactions
  UNION ALL SELECT 'payments', payment_id FROM core_payments
  UNION ALL SELECT 'credit', credit_id FROM core_credit
),
staged AS (
  SELECT 'transactions' AS source_table, transaction_id AS id, loaded_at FROM stage_transactions
  UNION ALL SELECT 'payments', payment_id, loaded_at FROM stage_payments
  UNION ALL SELECT 'credit', credit_id, loaded_at FROM stage_credit
),
cursors AS (SELECT source_table, max(last_processed_id) AS w FROM pipeline_watermark WHERE source_schema = 'core' GROUP BY ALL),
found AS (
  SELECT s.source_table, s.id, seen.published_at, staged.loaded_at, seen.message,
         CASE WHEN staged.id IS NOT NULL THEN 'staged' WHEN seen.pending THEN 'pending' WHEN seen.failed THEN 'failed'
              WHEN seen.id IS NOT NULL THEN 'published' WHEN w IS NULL OR s.id > w THEN 'waiting' ELSE 'lost' END AS progress
  FROM sources s LEFT JOIN staged USING (source_table, id) LEFT JOIN cursors USING (source_table)
  LEFT JOIN seen ON seen.topic = 'core.' || s.source_table AND seen.id = s.id
)
SELECT source_table, id, progress, timezone('UTC', published_at) AS published_at, timezone('UTC', loaded_at) AS staged_at,
       CASE WHEN progress = 'failed' THEN message END AS error_message
FROM found
