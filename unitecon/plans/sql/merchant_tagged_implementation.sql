SELECT merchant_id, period,
       CAST(sum(CASE WHEN department_number = '513000' THEN amount END) AS DECIMAL(28, 2)) AS installers_amount,
       CAST(sum(CASE WHEN department_number IS NOT NULL AND department_number <> '513000' THEN amount END)
            AS DECIMAL(28, 2)) AS other_amount,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM ledger_monthly
WHERE merchant_id IS NOT NULL AND sub_function = 'Implementation' AND cac_class = 'CAC'
  AND period >= DATE '@report_start@'
GROUP BY merchant_id, period
