SELECT activation_month, sum(referral_cost) AS referral_cost_total, max(deal_cost) AS deal_cost_max,
       median(deal_cost) AS deal_cost_median, min(deal_cost) AS deal_cost_min, sum(deal_cost) AS deal_cost_total,
       sum(bonus_cost) AS bonus_cost_total, sum(non_productive_cost) AS non_productive_cost_total
FROM cac_allocation
GROUP BY activation_month
ORDER BY activation_month DESC
