WITH entries AS (
  SELECT m.original_merchant_id, lm.period AS month, CASE WHEN lm.pnl_l1 = 'Revenue' THEN -lm.amount ELSE 0 END AS revenue,
         CASE WHEN lm.pnl_l1 = 'Cost Of Revenue' THEN lm.amount ELSE 0 END AS cost_of_revenue, 0 AS residual_pay, 0 AS other_pay
  FROM ledger_monthly lm
  JOIN merchant_ids m ON m.merchant_id = lm.merchant_id
  WHERE lm.pnl_l1 IN ('Revenue', 'Cost Of Revenue') AND m.original_merchant_id IS NOT NULL
  UNION ALL
  SELECT original_merchant_id, CAST(date_trunc('month', accrual_at) AS DATE), 0, 0,
         CASE WHEN type IS NOT DISTINCT FROM 'residual' THEN coalesce(amount, 0) ELSE 0 END,
         CASE WHEN type IS DISTINCT FROM 'residual' THEN coalesce(amount, 0) ELSE 0 END
  FROM compensation_ledger
), monthly AS (
  SELECT original_merchant_id, month, sum(revenue) AS revenue, sum(cost_of_revenue) AS cost_of_revenue,
         sum(residual_pay) AS residual_pay, sum(other_pay) AS other_pay,
         sum(revenue) - sum(cost_of_revenue) - sum(residual_pay) - sum(other_pay) AS margin
  FROM entries GROUP BY ALL
)
SELECT original_merchant_id, month, CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       CAST(cost_of_revenue AS DECIMAL(38, 2)) AS cost_of_revenue, CAST(residual_pay AS DECIMAL(38, 2)) AS residual_pay,
       CAST(other_pay AS DECIMAL(38, 2)) AS other_pay, CAST(margin AS DECIMAL(38, 2)) AS margin,
       CAST(sum(margin) OVER (PARTITION BY original_merchant_id ORDER BY month) AS DECIMAL(38, 2)) AS margin_to_date
FROM monthly
