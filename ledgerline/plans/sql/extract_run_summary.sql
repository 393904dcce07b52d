-- Rows one extraction run publishes and how each cursor moves.
WITH w AS (
  SELECT source_table, max(last_processed_id) AS w FROM pipeline_watermark
  WHERE source_schema = 'core' GROUP BY source_table
),
s AS (
  SELECT 'transactions' AS source_table, count(c.transaction_id) AS published, max(c.transaction_id) AS top, w.w
  FROM w LEFT JOIN core_transactions c ON c.transaction_id > w.w WHERE w.source_table = 'transactions' GROUP BY w.w
  UNION ALL
  SELECT 'payments', count(c.payment_id), max(c.payment_id), w.w
  FROM w LEFT JOIN core_payments c ON c.payment_id > w.w WHERE w.source_table = 'payments' GROUP BY w.w
  UNION ALL
  SELECT 'credit', count(c.credit_id), max(c.credit_id), w.w
  FROM w LEFT JOIN core_credit c ON c.credit_id > w.w WHERE w.source_table = 'credit' GROUP BY w.w
)
SELECT source_table, published, w AS previous_watermark, greatest(w, coalesce(top, w)) AS new_watermark FROM s
