SELECT r.payment_id, r.agent_id, r.transaction_id, t.payroll_id, t.completed_at,
       CAST(r.month AS TIMESTAMP) AS accrual_at, r.merchant_id, m.original_merchant_id, r.residual AS amount
FROM residual_payments r
JOIN merchant_ids m ON m.merchant_id = r.merchant_id AND m.original_merchant_id IS NOT NULL
LEFT JOIN payout_lookup t ON t.transaction_id = r.transaction_id
WHERE r.agent_excluded = false AND r.merchant_excluded = false AND r.residual <> 0
  AND r.month >= DATE '@compensation_start@' AND r.is_deleted = 'false'
