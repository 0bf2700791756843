SELECT DISTINCT transaction_id, payroll_id, completed_at FROM agent_transactions
