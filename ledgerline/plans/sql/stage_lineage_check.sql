-- Stage rows whose position is not a processed raw event of the same entity.
WITH traced AS (
  SELECT DISTINCT kafka_topic, partition_id, kafka_offset, CASE WHEN event_type = 'TRANSACTION_CREATED' THEN 'transactions' WHEN event_type IN ('PAYMENT_CREATED', 'PAYMENT_COMPLETED') THEN 'payments' WHEN event_type IN ('CREDIT_REQUESTED', 'CREDIT_APPROVED') THEN 'credit' END AS entity
  FROM raw_events WHERE processing_status = 'PROCESSED'
)
SELECT 'stage_transactions' AS table_name, st.transaction_id AS id, st.kafka_topic, st.partition_id, st.kafka_offset
FROM stage_transactions st
WHERE NOT EXISTS (SELECT 1 FROM traced t WHERE t.entity = 'transactions' AND t.kafka_topic = st.kafka_topic
                  AND t.partition_id = st.partition_id AND t.kafka_offset = st.kafka_offset)
UNION ALL
SELECT 'stage_payments' AS table_name, st.payment_id AS id, st.kafka_topic, st.partition_id, st.kafka_offset
FROM stage_payments st
WHERE NOT EXISTS (SELECT 1 FROM traced t WHERE t.entity = 'payments' AND t.kafka_topic = st.kafka_topic
                  AND t.partition_id = st.partition_id AND t.kafka_offset = st.kafka_offset)
UNION ALL
SELECT 'stage_credit' AS table_name, st.credit_id AS id, st.kafka_topic, st.partition_id, st.kafka_offset
FROM stage_credit st
WHERE NOT EXISTS (SELECT 1 FROM traced t WHERE t.entity = 'credit' AND t.kafka_topic = st.kafka_topic
                  AND t.partition_id = st.partition_id AND t.kafka_offset = st.kafka_offset)
