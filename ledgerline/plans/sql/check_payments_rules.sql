-- Source value rules broken by stage rows.
SELECT payment_id, 'payment_method' AS rule FROM stage_payments WHERE payment_method NOT IN ('SEPA', 'INSTANT', 'CARD', 'DIRECT_DEBIT')
UNION ALL
SELECT payment_id, 'amount' AS rule FROM stage_payments WHERE amount <= 0
UNION ALL
SELECT payment_id, 'status' AS rule FROM stage_payments WHERE status NOT IN ('CREATED', 'PROCESSING', 'COMPLETED', 'FAILED', 'CANCELLED')
