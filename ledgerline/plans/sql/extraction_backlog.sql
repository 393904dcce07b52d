-- Source rows waiting above each id cursor.
WITH w AS (
  SELECT source_table, max(last_processed_id) AS w FROM pipeline_watermark
  WHERE source_schema = 'core' GROUP BY source_table
)
SELECT 'transactions' AS source_table, count(s.transaction_id) AS waiting, min(s.transaction_id) AS min_id,
       max(s.transaction_id) AS max_id, timezone('UTC', min(s.created_at)) AS oldest_created_at
FROM w LEFT JOIN core_transactions s ON s.transaction_id > w.w
WHERE w.source_table = 'transactions'
UNION ALL
SELECT 'payments', count(s.payment_id), min(s.payment_id), max(s.payment_id), timezone('UTC', min(s.created_at))
FROM w LEFT JOIN core_payments s ON s.payment_id > w.w
WHERE w.source_table = 'payments'
UNION ALL
SELECT 'credit', count(s.credit_id), min(s.credit_id), max(s.credit_id), timezone('UTC', min(s.created_at))
FROM w LEFT JOIN core_credit s ON s.credit_id > w.w
WHERE w.source_table = 'credit'
