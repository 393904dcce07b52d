-- Mandatory values that are null in the raw and stage tables.
SELECT 'raw_events' AS table_name, id AS row_id, 'id' AS column_name FROM raw_events WHERE id IS NULL
UNION ALL
SELECT 'raw_events' AS table_name, id AS row_id, 'payload' AS column_name FROM raw_events WHERE payload IS NULL
UNION ALL
SELECT 'raw_events' AS table_name, id AS row_id, 'kafka_topic' AS column_name FROM raw_events WHERE kafka_topic IS NULL
UNION ALL
SELECT 'raw_events' AS table_name, id AS row_id, 'partition_id' AS column_name FROM raw_events WHERE partition_id IS NULL
UNION ALL
SELECT 'raw_events' AS table_name, id AS row_id, 'kafka_offset' AS column_name FROM raw_events WHERE kafka_offset IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'transaction_id' FROM stage_transactions WHERE transaction_id IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'account_id' FROM stage_transactions WHERE account_id IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'transaction_type' FROM stage_transactions WHERE transaction_type IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'amount' FROM stage_transactions WHERE amount IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'currency' FROM stage_transactions WHERE currency IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'status' FROM stage_transactions WHERE status IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'booking_date' FROM stage_transactions WHERE booking_date IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'event_timestamp' FROM stage_transactions WHERE event_timestamp IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'kafka_topic' FROM stage_transactions WHERE kafka_topic IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'partition_id' FROM stage_transactions WHERE partition_id IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'kafka_offset' FROM stage_transactions WHERE kafka_offset IS NULL
UNION ALL
SELECT 'stage_transactions', transaction_id, 'loaded_at' FROM stage_transactions WHERE loaded_at IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'payment_id' FROM stage_payments WHERE payment_id IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'debtor_account' FROM stage_payments WHERE debtor_account IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'creditor_account' FROM stage_payments WHERE creditor_account IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'payment_method' FROM stage_payments WHERE payment_method IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'amount' FROM stage_payments WHERE amount IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'currency' FROM stage_payments WHERE currency IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'status' FROM stage_payments WHERE status IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'execution_date' FROM stage_payments WHERE execution_date IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'event_timestamp' FROM stage_payments WHERE event_timestamp IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'kafka_topic' FROM stage_payments WHERE kafka_topic IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'partition_id' FROM stage_payments WHERE partition_id IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'kafka_offset' FROM stage_payments WHERE kafka_offset IS NULL
UNION ALL
SELECT 'stage_payments', payment_id, 'loaded_at' FROM stage_payments WHERE loaded_at IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'credit_id' FROM stage_credit WHERE credit_id IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'customer_id' FROM stage_credit WHERE customer_id IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'credit_type' FROM stage_credit WHERE credit_type IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'requested_amount' FROM stage_credit WHERE requested_amount IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'currency' FROM stage_credit WHERE currency IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'status' FROM stage_credit WHERE status IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'event_timestamp' FROM stage_credit WHERE event_timestamp IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'kafka_topic' FROM stage_credit WHERE kafka_topic IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'partition_id' FROM stage_credit WHERE partition_id IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'kafka_offset' FROM stage_credit WHERE kafka_offset IS NULL
UNION ALL
SELECT 'stage_credit', credit_id, 'loaded_at' FROM stage_credit WHERE loaded_at IS NULL
