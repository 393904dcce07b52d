WITH movements AS (
  SELECT account_id, booking_date AS movement_date, currency, transaction_type AS movement, amount
  FROM stage_transactions WHERE status = 'COMPLETED'
  UNION ALL SELECT debtor_account, execution_date, currency, 'PAYMENT_SENT', amount FROM stage_payments WHERE status = 'COMPLETED'
  UNION ALL SELECT creditor_account, execution_date, currency, 'PAYMENT_RECEIVED', amount FROM stage_payments WHERE status = 'COMPLETED'
)
SELECT account_id, movement_date, currency, movement, count(*) AS movements, sum(amount)::DECIMAL(28,2) AS total_amount
FROM movements GROUP BY ALL
