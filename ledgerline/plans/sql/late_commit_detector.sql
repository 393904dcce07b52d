WITH sources AS (
  SELECT 'transactions' AS source_table, transaction_id AS id, created_at FROM core_transactions
  UNION ALL SELECT 'payments', payment_id, created_at FROM core_payments
  UNION ALL SELECT 'credit', credit_id, created_at FROM core_credit
)
SELECT s.source_table, s.id, s.created_at, w.updated_at AS cursor_saved_at
FROM sources s
JOIN (SELECT DISTINCT * FROM pipeline_watermark WHERE source_schema = 'core') w USING (source_table)
WHERE s.id > w.last_processed_id AND s.created_at < w.updated_at
