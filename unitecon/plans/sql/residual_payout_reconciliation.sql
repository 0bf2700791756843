WITH payments AS (
  SELECT agent_id, CAST(date_trunc('month', accrual_at) AS DATE) AS accrual_month, coalesce(sum(amount), 0) AS amount
  FROM compensation_ledger WHERE source = 'Residuals' GROUP BY ALL
), payouts AS (
  SELECT agent_id, CAST(date_trunc('month', accrual_at) AS DATE) AS accrual_month, coalesce(sum(amount), 0) AS amount
  FROM (SELECT DISTINCT transaction_id, agent_id, accrual_at, original_amount * payroll_sign AS amount
        FROM compensation_ledger WHERE residual_multiplier = 0)
  GROUP BY ALL
)
SELECT coalesce(p.agent_id, o.agent_id) AS agent_id, coalesce(p.accrual_month, o.accrual_month) AS accrual_month,
       CAST(coalesce(p.amount, 0) AS DECIMAL(38, 2)) AS payment_amount,
       CAST(coalesce(o.amount, 0) AS DECIMAL(38, 2)) AS payout_amount,
       CAST(coalesce(p.amount, 0) - coalesce(o.amount, 0) AS DECIMAL(38, 2)) AS gap,
       CASE WHEN p.amount IS NULL THEN 'payout only' WHEN o.amount IS NULL THEN 'payment only'
            WHEN p.amount = o.amount THEN 'balanced' ELSE 'different' END AS status
FROM payments p
FULL JOIN payouts o ON o.agent_id IS NOT DISTINCT FROM p.agent_id AND o.accrual_month = p.accrual_month
