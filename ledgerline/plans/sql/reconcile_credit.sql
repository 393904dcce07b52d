-- Published source rows against the stage table.
WITH w AS (SELECT max(last_processed_id) AS w FROM pipeline_watermark WHERE source_schema = 'core' AND source_table = 'credit'),
j AS (
  SELECT coalesce(c.credit_id, st.credit_id) AS credit_id,
         c.credit_id IS NOT NULL AS in_core, st.credit_id IS NOT NULL AS in_stage,
         concat_ws(', ', CASE WHEN c.customer_id IS DISTINCT FROM st.customer_id THEN 'customer_id' END, CASE WHEN c.credit_type IS DISTINCT FROM st.credit_type THEN 'credit_type' END, CASE WHEN c.requested_amount IS DISTINCT FROM st.requested_amount THEN 'requested_amount' END, CASE WHEN c.approved_amount IS DISTINCT FROM st.approved_amount THEN 'approved_amount' END, CASE WHEN c.currency IS DISTINCT FROM st.currency THEN 'currency' END, CASE WHEN c.interest_rate IS DISTINCT FROM st.interest_rate THEN 'interest_rate' END, CASE WHEN c.term_months IS DISTINCT FROM st.term_months THEN 'term_months' END, CASE WHEN c.status IS DISTINCT FROM st.status THEN 'status' END) AS differing
  FROM core_credit c FULL OUTER JOIN stage_credit st ON c.credit_id = st.credit_id
)
SELECT credit_id,
       CASE WHEN NOT in_stage THEN 'missing_in_stage' WHEN NOT in_core THEN 'extra_in_stage' ELSE 'differs' END AS finding,
       CASE WHEN in_core AND in_stage THEN differing END AS differing
FROM j, w
WHERE (NOT in_stage AND credit_id <= w.w) OR (NOT in_core) OR (in_core AND in_stage AND differing <> '')
