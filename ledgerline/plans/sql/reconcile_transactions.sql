-- Published source rows against the stage table.
WITH w AS (SELECT max(last_processed_id) AS w FROM pipeline_watermark WHERE source_schema = 'core' AND source_table = 'transactions'),
j AS (
  SELECT coalesce(c.transaction_id, st.transaction_id) AS transaction_id,
         c.transaction_id IS NOT NULL AS in_core, st.transaction_id IS NOT NULL AS in_stage,
         concat_ws(', ', CASE WHEN c.account_id IS DISTINCT FROM st.account_id THEN 'account_id' END, CASE WHEN c.transaction_type IS DISTINCT FROM st.transaction_type THEN 'transaction_type' END, CASE WHEN c.amount IS DISTINCT FROM st.amount THEN 'amount' END, CASE WHEN c.currency IS DISTINCT FROM st.currency THEN 'currency' END, CASE WHEN c.status IS DISTINCT FROM st.status THEN 'status' END, CASE WHEN c.booking_date IS DISTINCT FROM st.booking_date THEN 'booking_date' END) AS differing
  FROM core_transactions c FULL OUTER JOIN stage_transactions st ON c.transaction_id = st.transaction_id
)
SELECT transaction_id,
       CASE WHEN NOT in_stage THEN 'missing_in_stage' WHEN NOT in_core THEN 'extra_in_stage' ELSE 'differs' END AS finding,
       CASE WHEN in_core AND in_stage THEN differing END AS differing
FROM j, w
WHERE (NOT in_stage AND transaction_id <= w.w) OR (NOT in_core) OR (in_core AND in_stage AND differing <> '')
