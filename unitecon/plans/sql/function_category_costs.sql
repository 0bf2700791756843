SELECT unit_economics_l3, sub_function, cac_class, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM ledger_monthly
WHERE period = DATE '@category_costs_month@' AND cac_class <> 'Non CAC'
GROUP BY unit_economics_l3, sub_function, cac_class
