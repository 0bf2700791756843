SELECT original_merchant_id, CAST(date_trunc('month', accrual_at) AS DATE) AS accrual_month,
       CAST(sum(CASE WHEN type = 'residual' THEN amount END) AS DECIMAL(38, 2)) AS residual_amount,
       CAST(sum(CASE WHEN NOT (type = 'residual') THEN amount END) AS DECIMAL(38, 2)) AS other_amount,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_amount,
       CAST(count(*) AS BIGINT) AS entries
FROM compensation_ledger
GROUP BY original_merchant_id, CAST(date_trunc('month', accrual_at) AS DATE)
