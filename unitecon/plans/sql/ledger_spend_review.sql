SELECT unit_economics_l3, department_number, account_number,
       CAST(round(sum(amount), 0) AS DECIMAL(27, 0)) AS total_amount
FROM ledger_lines
WHERE period = DATE '@spend_review_month@'
GROUP BY unit_economics_l3, department_number, account_number
ORDER BY unit_economics_l3 ASC NULLS LAST, department_number ASC NULLS LAST, total_amount DESC
