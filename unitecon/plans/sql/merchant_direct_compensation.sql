SELECT d.original_merchant_id, d.activation_month, d.sales_channel,
       CAST(coalesce(sum(CASE WHEN l.type = 'residual' AND l.accrual_at = CAST(d.first_full_month AS TIMESTAMP)
                              THEN l.amount END), 0) AS DECIMAL(28, 2)) AS residuals_direct,
       CAST(coalesce(sum(CASE WHEN l.type <> 'residual' THEN l.amount END), 0) AS DECIMAL(28, 2))
         AS commissions_direct
FROM merchant_dimension d
LEFT JOIN compensation_ledger l ON l.original_merchant_id = d.original_merchant_id
WHERE d.activation_month >= DATE '@report_start@'
GROUP BY d.original_merchant_id, d.activation_month, d.sales_channel
