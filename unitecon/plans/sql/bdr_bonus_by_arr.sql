SELECT original_merchant_id, activation_month, activated_arr, bonus_cost_by_arr FROM cac_allocation
