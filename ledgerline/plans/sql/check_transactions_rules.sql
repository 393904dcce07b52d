-- Source value rules broken by stage rows.
SELECT transaction_id, 'transaction_type' AS rule FROM stage_transactions WHERE transaction_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'FEE')
UNION ALL
SELECT transaction_id, 'amount' AS rule FROM stage_transactions WHERE amount <= 0
UNION ALL
SELECT transaction_id, 'status' AS rule FROM stage_transactions WHERE status NOT IN ('PENDING', 'COMPLETED', 'REJECTED', 'CANCELLED')
