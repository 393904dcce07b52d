-- Messages decoded once per position: env is the envelope object (parsed again when the
-- value is a JSON string holding JSON), or null when the value is not such an object.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, timestamp, value FROM topic_messages),
t AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM (SELECT *, try(decode(value)) AS txt FROM m)),
e AS (
  SELECT *,
         CASE WHEN json_type(j) = 'OBJECT' THEN j
              WHEN json_type(j) = 'VARCHAR' AND json_valid(j ->> '$') AND json_type(j ->> '$') = 'OBJECT'
              THEN j ->> '$' END AS env
  FROM t
),
f AS (
  SELECT topic, "partition", "offset", unnest(json_keys(env, '$.data')) AS field
  FROM e WHERE env IS NOT NULL AND json_type(env, '$.data') = 'OBJECT'
)
SELECT topic, field, count(DISTINCT ("partition", "offset")) AS messages
FROM f
WHERE NOT (
  (topic = 'core.transactions' AND field IN ('transaction_id', 'account_id', 'transaction_type', 'amount', 'currency', 'status', 'booking_date', 'created_at', 'updated_at'))
  OR (topic = 'core.payments' AND field IN ('payment_id', 'debtor_account', 'creditor_account', 'payment_method', 'amount', 'currency', 'status', 'execution_date', 'created_at', 'updated_at'))
  OR (topic = 'core.credit' AND field IN ('credit_id', 'customer_id', 'credit_type', 'requested_amount', 'approved_amount', 'currency', 'interest_rate', 'term_months', 'status', 'created_at', 'updated_at'))
)
GROUP BY topic, field
