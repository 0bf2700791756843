SELECT original_merchant_id, activation_month, lead_source, month_referral_count AS referral_count, referral_cost
FROM cac_allocation
