-- Text longer than its declared width, trailing spaces excepted.
SELECT 'raw_events' AS table_name, id AS row_id, 'event_id' AS column_name, CAST(length(rtrim(event_id, ' ')) AS INTEGER) AS length FROM raw_events WHERE length(rtrim(event_id, ' ')) > 100
UNION ALL
SELECT 'raw_events' AS table_name, id AS row_id, 'event_type' AS column_name, CAST(length(rtrim(event_type, ' ')) AS INTEGER) AS length FROM raw_events WHERE length(rtrim(event_type, ' ')) > 100
UNION ALL
SELECT 'raw_events' AS table_name, id AS row_id, 'kafka_topic' AS column_name, CAST(length(rtrim(kafka_topic, ' ')) AS INTEGER) AS length FROM raw_events WHERE length(rtrim(kafka_topic, ' ')) > 200
UNION ALL
SELECT 'raw_events' AS table_name, id AS row_id, 'processing_status' AS column_name, CAST(length(rtrim(processing_status, ' ')) AS INTEGER) AS length FROM raw_events WHERE length(rtrim(processing_status, ' ')) > 20
UNION ALL
SELECT 'stage_transactions', transaction_id, 'transaction_type', CAST(length(rtrim(transaction_type, ' ')) AS INTEGER) FROM stage_transactions WHERE length(rtrim(transaction_type, ' ')) > 30
UNION ALL
SELECT 'stage_transactions', transaction_id, 'currency', CAST(length(rtrim(currency, ' ')) AS INTEGER) FROM stage_transactions WHERE length(rtrim(currency, ' ')) > 3
UNION ALL
SELECT 'stage_transactions', transaction_id, 'status', CAST(length(rtrim(status, ' ')) AS INTEGER) FROM stage_transactions WHERE length(rtrim(status, ' ')) > 20
UNION ALL
SELECT 'stage_transactions', transaction_id, 'kafka_topic', CAST(length(rtrim(kafka_topic, ' ')) AS INTEGER) FROM stage_transactions WHERE length(rtrim(kafka_topic, ' ')) > 200
UNION ALL
SELECT 'stage_payments', payment_id, 'payment_method', CAST(length(rtrim(payment_method, ' ')) AS INTEGER) FROM stage_payments WHERE length(rtrim(payment_method, ' ')) > 30
UNION ALL
SELECT 'stage_payments', payment_id, 'currency', CAST(length(rtrim(currency, ' ')) AS INTEGER) FROM stage_payments WHERE length(rtrim(currency, ' ')) > 3
UNION ALL
SELECT 'stage_payments', payment_id, 'status', CAST(length(rtrim(status, ' ')) AS INTEGER) FROM stage_payments WHERE length(rtrim(status, ' ')) > 20
UNION ALL
SELECT 'stage_payments', payment_id, 'kafka_topic', CAST(length(rtrim(kafka_topic, ' ')) AS INTEGER) FROM stage_payments WHERE length(rtrim(kafka_topic, ' ')) > 200
UNION ALL
SELECT 'stage_credit', credit_id, 'credit_type', CAST(length(rtrim(credit_type, ' ')) AS INTEGER) FROM stage_credit WHERE length(rtrim(credit_type, ' ')) > 30
UNION ALL
SELECT 'stage_credit', credit_id, 'currency', CAST(length(rtrim(currency, ' ')) AS INTEGER) FROM stage_credit WHERE length(rtrim(currency, ' ')) > 3
UNION ALL
SELECT 'stage_credit', credit_id, 'status', CAST(length(rtrim(status, ' ')) AS INTEGER) FROM stage_credit WHERE length(rtrim(status, ' ')) > 20
UNION ALL
SELECT 'stage_credit', credit_id, 'kafka_topic', CAST(length(rtrim(kafka_topic, ' ')) AS INTEGER) FROM stage_credit WHERE length(rtrim(kafka_topic, ' ')) > 200
