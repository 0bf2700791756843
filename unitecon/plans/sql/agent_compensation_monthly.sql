SELECT agent_id, CAST(date_trunc('month', accrual_at) AS DATE) AS accrual_month, source, type, residual_detail,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount, CAST(count(*) AS BIGINT) AS entries
FROM compensation_ledger
GROUP BY agent_id, CAST(date_trunc('month', accrual_at) AS DATE), source, type, residual_detail
