WITH costs AS (
  SELECT s.original_merchant_id, s.activation_month, s.metric_index, s.metric_label, f.*,
         CASE WHEN f.bonus_cost IS NOT NULL OR f.non_commission_cost IS NOT NULL
              THEN coalesce(f.bonus_cost, 0) + coalesce(f.non_commission_cost, 0) END AS whole_cost
  FROM merchant_cac_statement s
  LEFT JOIN (SELECT original_merchant_id AS served_id, sub_function, bonus_cost, non_commission_cost, productive_cost,
                    non_productive_cost
             FROM function_cost_allocation) f
    ON f.served_id = s.original_merchant_id
   AND f.sub_function = CASE WHEN s.metric_index = 12 THEN 'Deployment' WHEN s.metric_index = 16 THEN 'Marketing'
                             WHEN s.metric_index = 17 THEN 'Customer Success' WHEN s.metric_index IN (20, 21) THEN 'Salary'
                             WHEN s.metric_index = 22 THEN 'Commission Only'
                             WHEN s.metric_index IN (28, 29) THEN 'Sales Management'
                             WHEN s.metric_index = 30 THEN 'Dealer Management' END
  WHERE s.metric_index IN (8, 12, 14, 16, 17, 20, 21, 22, 23, 28, 29, 30)
)
SELECT c.original_merchant_id, c.activation_month, c.metric_index, c.metric_label,
       CASE WHEN c.metric_index = 8 THEN CAST(r.activation_hardware_cost AS DOUBLE)
            WHEN c.metric_index = 14 THEN u.implementation_cost
            WHEN c.metric_index = 20 THEN c.productive_cost
            WHEN c.metric_index = 21 THEN c.non_productive_cost
            WHEN c.metric_index IN (22, 29) THEN c.bonus_cost
            WHEN c.metric_index = 23 THEN CAST(d.commissions_direct AS DOUBLE)
            WHEN c.metric_index = 28 THEN c.non_commission_cost
            ELSE c.whole_cost END AS metric_value
FROM costs c
LEFT JOIN merchant_revenue_phases r ON r.original_merchant_id = c.original_merchant_id
LEFT JOIN merchant_unit_economics u ON u.original_merchant_id = c.original_merchant_id
LEFT JOIN merchant_direct_compensation d ON d.original_merchant_id = c.original_merchant_id
