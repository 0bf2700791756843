SELECT original_merchant_id, account_id, agent_id, accepted_date, accepted_month, activation_month,
       first_full_month, approved_arr, activated_arr, approved_vertical, activated_vertical, is_dealer,
       pipeline_source, employee_id, agent_type, agent_is_dealer, sales_channel, first_full_month_gpv,
       first_full_month_processing_revenue, first_full_month_software_revenue, dealer_group, agent_class,
       merchant_type, residual_share, residual_band, lead_source, bdr_id
FROM merchant_base
