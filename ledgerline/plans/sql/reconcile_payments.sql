-- Published source rows against the stage table.
WITH w AS (SELECT max(last_processed_id) AS w FROM pipeline_watermark WHERE source_schema = 'core' AND source_table = 'payments'),
j AS (
  SELECT coalesce(c.payment_id, st.payment_id) AS payment_id,
         c.payment_id IS NOT NULL AS in_core, st.payment_id IS NOT NULL AS in_stage,
         concat_ws(', ', CASE WHEN c.debtor_account IS DISTINCT FROM st.debtor_account THEN 'debtor_account' END, CASE WHEN c.creditor_account IS DISTINCT FROM st.creditor_account THEN 'creditor_account' END, CASE WHEN c.payment_method IS DISTINCT FROM st.payment_method THEN 'payment_method' END, CASE WHEN c.amount IS DISTINCT FROM st.amount THEN 'amount' END, CASE WHEN c.currency IS DISTINCT FROM st.currency THEN 'currency' END, CASE WHEN c.status IS DISTINCT FROM st.status THEN 'status' END, CASE WHEN c.execution_date IS DISTINCT FROM st.execution_date THEN 'execution_date' END) AS differing
  FROM core_payments c FULL OUTER JOIN stage_payments st ON c.payment_id = st.payment_id
)
SELECT payment_id,
       CASE WHEN NOT in_stage THEN 'missing_in_stage' WHEN NOT in_core THEN 'extra_in_stage' ELSE 'differs' END AS finding,
       CASE WHEN in_core AND in_stage THEN differing END AS differing
FROM j, w
WHERE (NOT in_stage AND payment_id <= w.w) OR (NOT in_core) OR (in_core AND in_stage AND differing <> '')
