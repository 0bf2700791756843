SELECT original_merchant_id, activation_month, lead_source, bdr_merchant_count, productive_pct, non_productive_pct,
       productive_cost, non_productive_cost, bonus_cost, deal_cost
FROM cac_allocation
