SELECT period,
       CAST(sum(CASE WHEN department_number = '513000' THEN amount END) AS DECIMAL(28, 2)) AS installers_amount,
       CAST(sum(CASE WHEN department_number IS NOT NULL AND department_number <> '513000' THEN amount END)
            AS DECIMAL(28, 2)) AS other_amount,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM ledger_monthly
WHERE sub_function = 'Implementation' AND cac_class <> 'Non CAC' AND period >= DATE '@report_start@'
GROUP BY period
