SELECT 'orig_merchants' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 16 AS column_count FROM orig_merchants
UNION ALL SELECT 'merchant_ids', count(*), 6 FROM merchant_ids
UNION ALL SELECT 'agent_days', count(*), 6 FROM agent_days
UNION ALL SELECT 'worker_snapshots', count(*), 12 FROM worker_snapshots
UNION ALL SELECT 'impl_cases', count(*), 15 FROM impl_cases
UNION ALL SELECT 'revenue_rollforward', count(*), 6 FROM revenue_rollforward
UNION ALL SELECT 'residual_payments', count(*), 9 FROM residual_payments
UNION ALL SELECT 'agent_transactions', count(*), 9 FROM agent_transactions
UNION ALL SELECT 'gl_lines', count(*), 11 FROM gl_lines
UNION ALL SELECT 'pnl_account_departments', count(*), 10 FROM pnl_account_departments
UNION ALL SELECT 'erp_transactions', count(*), 10 FROM erp_transactions
UNION ALL SELECT 'erp_lines', count(*), 10 FROM erp_lines
