WITH entries AS (
  SELECT agent_id, activation_month AS month, 1 AS activated, activated_arr, 0 AS residual, 0 AS other
  FROM merchant_lifecycle WHERE activated_arr > 0 AND activation_month IS NOT NULL
  UNION ALL
  SELECT agent_id, CAST(date_trunc('month', accrual_at) AS DATE), 0, 0, CASE WHEN type = 'residual' THEN amount ELSE 0 END,
         CASE WHEN type = 'residual' THEN 0 ELSE amount END
  FROM compensation_ledger
)
SELECT e.agent_id, e.month, any_value(a.agent_type) AS agent_type, any_value(a.sales_channel) AS sales_channel,
       CAST(sum(e.activated) AS BIGINT) AS activated_count, CAST(sum(e.activated_arr) AS DECIMAL(28, 2)) AS activated_arr,
       CAST(coalesce(sum(e.residual), 0) AS DECIMAL(38, 2)) AS residual_pay, CAST(coalesce(sum(e.other), 0) AS DECIMAL(38, 2)) AS other_pay
FROM entries e
LEFT JOIN (SELECT agent_id, date_trunc('month', day) AS month, agent_type, sales_channel
           FROM agent_days
           QUALIFY row_number() OVER (PARTITION BY agent_id, date_trunc('month', day) ORDER BY day DESC) = 1) a
       ON a.agent_id = e.agent_id AND a.month = e.month
GROUP BY e.agent_id, e.month
