-- Source value rules broken by stage rows.
SELECT credit_id, 'credit_type' AS rule FROM stage_credit WHERE credit_type NOT IN ('PERSONAL', 'MORTGAGE', 'CAR', 'OVERDRAFT')
UNION ALL
SELECT credit_id, 'requested_amount' AS rule FROM stage_credit WHERE requested_amount <= 0
UNION ALL
SELECT credit_id, 'approved_amount' AS rule FROM stage_credit WHERE approved_amount < 0
UNION ALL
SELECT credit_id, 'interest_rate' AS rule FROM stage_credit WHERE interest_rate < 0
UNION ALL
SELECT credit_id, 'term_months' AS rule FROM stage_credit WHERE term_months <= 0
UNION ALL
SELECT credit_id, 'status' AS rule FROM stage_credit WHERE status NOT IN ('REQUESTED', 'UNDER_REVIEW', 'APPROVED', 'REJECTED', 'ACTIVE', 'CLOSED')
