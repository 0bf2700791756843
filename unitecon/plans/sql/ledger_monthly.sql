SELECT period, department_number, merchant_id, pnl_l1, pnl_l2, pnl_l3, cac_treatment, unit_economics_l3,
       sub_function, cac_class, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM ledger_lines
GROUP BY period, department_number, merchant_id, pnl_l1, pnl_l2, pnl_l3, cac_treatment, unit_economics_l3,
         sub_function, cac_class
