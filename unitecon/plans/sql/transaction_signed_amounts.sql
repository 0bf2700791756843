SELECT transaction_id, agent_id, payroll_id, merchant_id, original_merchant_id, completed_at, accrual_at, type,
       type_label, description, type_detail, residual_detail, debit_sign,
       CAST(payroll_factor * debit_sign AS INTEGER) AS payroll_sign, amount AS original_amount, residual_multiplier,
       CAST(amount * payroll_factor * debit_sign * residual_multiplier AS DECIMAL(28, 2)) AS signed_amount
FROM (
  SELECT c.*,
         CAST(CASE WHEN c.type_label IN ('Debit', 'Chargeback') AND c.amount > 0 THEN -1 ELSE 1 END AS INTEGER)
           AS debit_sign,
         CASE WHEN c.type_label = 'Residual Buyout Debit' THEN -1
              WHEN c.type_label IN ('Advance Against Bonuses', 'Advance Against Residuals') THEN 0
              WHEN c.type_label = 'Merchant Fee Debit W2 (Post-tax)' THEN 1
              WHEN c.description = 'Loan Settlement' THEN -1
              WHEN c.description = 'Loan Payoff Settlement' THEN 0
              ELSE 1 END AS payroll_factor,
         CAST(CASE WHEN c.type = 'residual' AND c.residual_detail = 'Monthly Residuals' THEN 0 ELSE 1 END AS INTEGER)
           AS residual_multiplier
  FROM transaction_classification c
)
