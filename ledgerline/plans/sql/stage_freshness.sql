-- Size and freshness of each stage table.
SELECT 'stage_transactions' AS table_name, count(*) AS rows,
       timezone('UTC', max(event_timestamp)) AS max_event_timestamp, timezone('UTC', max(loaded_at)) AS max_loaded_at,
       max((epoch_us(loaded_at) - epoch_us(event_timestamp)) / 1000000.0) AS max_delay_seconds
FROM stage_transactions
UNION ALL
SELECT 'stage_payments', count(*), timezone('UTC', max(event_timestamp)), timezone('UTC', max(loaded_at)),
       max((epoch_us(loaded_at) - epoch_us(event_timestamp)) / 1000000.0)
FROM stage_payments
UNION ALL
SELECT 'stage_credit', count(*), timezone('UTC', max(event_timestamp)), timezone('UTC', max(loaded_at)),
       max((epoch_us(loaded_at) - epoch_us(event_timestamp)) / 1000000.0)
FROM stage_credit
