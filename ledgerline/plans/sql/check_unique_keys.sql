-- Key values held by two or more rows.
SELECT 'raw_events' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM raw_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'raw_events' AS table_name, 'position' AS key_name, CAST(kafka_topic AS VARCHAR) || '/' || CAST(partition_id AS VARCHAR) || '/' || CAST(kafka_offset AS VARCHAR) AS key_value, count(*) AS rows FROM raw_events WHERE kafka_topic IS NOT NULL AND partition_id IS NOT NULL AND kafka_offset IS NOT NULL GROUP BY kafka_topic, partition_id, kafka_offset HAVING count(*) > 1
UNION ALL
SELECT 'stage_transactions' AS table_name, 'id' AS key_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS rows FROM stage_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_transactions' AS table_name, 'position' AS key_name, CAST(kafka_topic AS VARCHAR) || '/' || CAST(partition_id AS VARCHAR) || '/' || CAST(kafka_offset AS VARCHAR) AS key_value, count(*) AS rows FROM stage_transactions WHERE kafka_topic IS NOT NULL AND partition_id IS NOT NULL AND kafka_offset IS NOT NULL GROUP BY kafka_topic, partition_id, kafka_offset HAVING count(*) > 1
UNION ALL
SELECT 'stage_payments' AS table_name, 'id' AS key_name, CAST(payment_id AS VARCHAR) AS key_value, count(*) AS rows FROM stage_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_payments' AS table_name, 'position' AS key_name, CAST(kafka_topic AS VARCHAR) || '/' || CAST(partition_id AS VARCHAR) || '/' || CAST(kafka_offset AS VARCHAR) AS key_value, count(*) AS rows FROM stage_payments WHERE kafka_topic IS NOT NULL AND partition_id IS NOT NULL AND kafka_offset IS NOT NULL GROUP BY kafka_topic, partition_id, kafka_offset HAVING count(*) > 1
UNION ALL
SELECT 'stage_credit' AS table_name, 'id' AS key_name, CAST(credit_id AS VARCHAR) AS key_value, count(*) AS rows FROM stage_credit WHERE credit_id IS NOT NULL GROUP BY credit_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_credit' AS table_name, 'position' AS key_name, CAST(kafka_topic AS VARCHAR) || '/' || CAST(partition_id AS VARCHAR) || '/' || CAST(kafka_offset AS VARCHAR) AS key_value, count(*) AS rows FROM stage_credit WHERE kafka_topic IS NOT NULL AND partition_id IS NOT NULL AND kafka_offset IS NOT NULL GROUP BY kafka_topic, partition_id, kafka_offset HAVING count(*) > 1
