SELECT original_merchant_id, account_id, agent_id, payments_mid, accepted_date,
       CAST(date_trunc('month', accepted_date) AS DATE) AS accepted_month, first_transaction_date,
       activation_month, CAST(activation_month + INTERVAL 1 MONTH AS DATE) AS first_full_month,
       approved_arr, activated_arr, coalesce(approved_vertical, 'SMB') AS approved_vertical, activated_vertical,
       is_dealer, pipeline_source, acquisition_channel, bdr_user_id, residual_share
FROM orig_merchants
WHERE account_id IS NOT NULL
