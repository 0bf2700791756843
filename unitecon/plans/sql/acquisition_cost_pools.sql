SELECT period,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CAST(sum(CASE WHEN unit_economics_l3 = 'Merchant Referral' THEN amount END) AS DECIMAL(28, 2)) AS referral_pool,
       CAST(sum(CASE WHEN sub_function = 'BDR' AND unit_economics_l3 = 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS bdr_bonus_pool,
       CAST(sum(CASE WHEN sub_function = 'BDR' AND unit_economics_l3 <> 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS bdr_non_commission_pool,
       CAST(sum(CASE WHEN sub_function = 'Commission Only' AND unit_economics_l3 = 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS commission_only_bonus_pool,
       CAST(sum(CASE WHEN sub_function = 'Commission Only' AND unit_economics_l3 <> 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS commission_only_non_commission_pool,
       CAST(sum(CASE WHEN sub_function = 'Salary' AND unit_economics_l3 = 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS salary_bonus_pool,
       CAST(sum(CASE WHEN sub_function = 'Salary' AND unit_economics_l3 <> 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS salary_non_commission_pool,
       CAST(sum(CASE WHEN sub_function = 'Dealer Management' AND unit_economics_l3 = 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS dealer_mgmt_bonus_pool,
       CAST(sum(CASE WHEN sub_function = 'Dealer Management' AND unit_economics_l3 <> 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS dealer_mgmt_non_commission_pool,
       CAST(sum(CASE WHEN sub_function = 'Sales Management' AND unit_economics_l3 = 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS sales_mgmt_bonus_pool,
       CAST(sum(CASE WHEN sub_function = 'Sales Management' AND unit_economics_l3 <> 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS sales_mgmt_non_commission_pool,
       CAST(sum(CASE WHEN sub_function = 'Dealer' AND unit_economics_l3 = 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS dealer_bonus_pool,
       CAST(sum(CASE WHEN sub_function = 'Dealer' AND unit_economics_l3 <> 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS dealer_non_commission_pool,
       CAST(sum(CASE WHEN sub_function = '1099s' AND unit_economics_l3 = 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS agents_1099_bonus_pool,
       CAST(sum(CASE WHEN sub_function = '1099s' AND unit_economics_l3 <> 'Bonuses Commissions' THEN amount END) AS DECIMAL(28, 2)) AS agents_1099_non_commission_pool
FROM ledger_monthly
WHERE cac_class <> 'Non CAC'
GROUP BY period
