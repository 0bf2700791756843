SELECT d.original_merchant_id, d.activation_month, d.lead_source, d.activated_arr,
       i.standard_cost, i.implementation_cost, a.deal_cost, a.bonus_cost, a.referral_cost,
       c.residuals_direct, c.commissions_direct, s.software_cost_estimate, r.total_amount AS revenue_total
FROM merchant_dimension d
LEFT JOIN (SELECT original_merchant_id, sum(standard_cost) AS standard_cost, sum(allocated_total) AS implementation_cost
           FROM merchant_implementation_cost GROUP BY original_merchant_id) i
       ON i.original_merchant_id = d.original_merchant_id
LEFT JOIN cac_allocation a ON a.original_merchant_id = d.original_merchant_id
LEFT JOIN merchant_direct_compensation c ON c.original_merchant_id = d.original_merchant_id
LEFT JOIN merchant_software_run_rate s ON s.original_merchant_id = d.original_merchant_id
LEFT JOIN merchant_revenue_phases r ON r.original_merchant_id = d.original_merchant_id
