SELECT 'Residuals' AS source, agent_id, transaction_id, payroll_id, completed_at, accrual_at, merchant_id,
       original_merchant_id, CASE WHEN merchant_id IS NULL THEN 'No Merchant' ELSE 'Merchant' END AS related_to_merchant,
       'Monthly Residuals' AS description, 'Residual' AS type_label, 'residual' AS type, 'residual' AS type_detail,
       'Monthly Residuals' AS residual_detail, CAST(1 AS INTEGER) AS debit_sign, CAST(1 AS INTEGER) AS payroll_sign,
       amount AS original_amount, CAST(1 AS INTEGER) AS residual_multiplier, CAST(amount AS DECIMAL(28, 2)) AS amount
FROM residual_entries
UNION ALL
SELECT 'Agent Transactions', agent_id, transaction_id, payroll_id, completed_at, accrual_at, merchant_id,
       original_merchant_id, CASE WHEN merchant_id IS NULL THEN 'No Merchant' ELSE 'Merchant' END,
       description, type_label, type, type_detail, residual_detail, debit_sign, payroll_sign, original_amount,
       residual_multiplier, signed_amount
FROM transaction_signed_amounts
