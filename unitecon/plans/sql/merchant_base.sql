SELECT l.*, a.employee_id, a.agent_type, a.is_dealer AS agent_is_dealer, a.sales_channel,
       r.gpv AS first_full_month_gpv, r.processing_revenue AS first_full_month_processing_revenue,
       r.software_revenue AS first_full_month_software_revenue,
       CASE WHEN l.agent_id IN ('@named_dealer_1@', '@named_dealer_2@') THEN 'Named Dealer'
            WHEN a.agent_type ILIKE '%inactive%' THEN 'Inactive'
            ELSE 'Other' END AS dealer_group,
       CASE WHEN l.agent_id IN ('@named_dealer_1@', '@named_dealer_2@') THEN 'Named Dealer'
            WHEN a.is_dealer THEN 'Dealer'
            WHEN a.agent_type = '1099-Inactive Lifetime' THEN 'Inactive Lifetime'
            WHEN a.agent_type ILIKE '%inactive%' THEN 'Inactive'
            WHEN a.agent_type ILIKE '%1099%' THEN '1099s'
            WHEN a.agent_type IN ('W2-FT Salary', 'W2-Monthly Guarantee') THEN 'W2 Salary'
            ELSE 'W2 Commission Only' END AS agent_class,
       CASE WHEN l.agent_id IN ('@named_dealer_1@', '@named_dealer_2@') THEN 'Named Dealer'
            ELSE a.sales_channel END AS merchant_type,
       CASE WHEN l.residual_share <= 0.09 THEN '0% to 9%'
            WHEN l.residual_share <= 0.19 THEN '10% to 19%'
            WHEN l.residual_share <= 0.49 THEN '20% to 49%'
            WHEN l.residual_share <= 0.79 THEN '50% to 79%'
            ELSE '80% +' END AS residual_band,
       CASE WHEN l.pipeline_source = 'BDR' THEN 'BDR'
            WHEN l.acquisition_channel = 'Merchant Referral' THEN 'Merchant Referral'
            ELSE 'Non BDR' END AS lead_source,
       CASE WHEN l.pipeline_source = 'BDR' AND l.bdr_user_id IS NULL THEN 'NA' ELSE l.bdr_user_id END AS bdr_id
FROM merchant_lifecycle l
LEFT JOIN agent_days a ON a.agent_id = l.agent_id AND a.day = l.accepted_date
LEFT JOIN (SELECT DISTINCT original_merchant_id, month, gpv, processing_revenue, software_revenue
           FROM revenue_rollforward WHERE lookback_period = 'Month') r
       ON r.original_merchant_id = l.original_merchant_id AND r.month = l.first_full_month
