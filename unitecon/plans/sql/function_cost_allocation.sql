WITH pools AS (
  SELECT period, sub_function,
         CAST(sum(CASE WHEN unit_economics_l3 = 'Bonuses Commissions' THEN amount END) AS DOUBLE) AS bonus_pool,
         CAST(sum(CASE WHEN unit_economics_l3 <> 'Bonuses Commissions' THEN amount END) AS DOUBLE) AS other_pool
  FROM ledger_lines
  WHERE cac_class <> 'Non CAC'
    AND (sub_function NOT IN ('Marketing', 'Customer Success', 'Deployment')
         OR (coalesce(pnl_l1, '') NOT IN ('Revenue', 'Cost Of Revenue')
             AND coalesce(unit_economics_l3, '') <> 'Merchant Referral'))
  GROUP BY period, sub_function
), served AS (
  SELECT o.original_merchant_id, o.activation_month, f.sub_function,
         count(*) OVER (PARTITION BY o.activation_month, f.sub_function) AS merchant_count
  FROM acquisition_cohort o
  JOIN (VALUES ('Salary', 'Salary'), ('Commission Only', 'Commission'), ('1099s', '1099'), ('Dealer', 'Dealer'),
               ('Dealer Management', 'Dealer'), ('Sales Management', NULL), ('Marketing', NULL),
               ('Customer Success', NULL), ('Deployment', NULL)) f (sub_function, channel)
    ON o.sales_channel = f.channel
    OR (f.sub_function = 'Sales Management' AND o.sales_channel <> 'Dealer')
    OR f.sub_function IN ('Marketing', 'Customer Success', 'Deployment')
), heads AS (
  SELECT h.base_month, 'Salary' AS sub_function, h.salary_headcount AS h, p.salary_productive AS p
  FROM function_headcount h JOIN monthly_productive_headcount p ON p.base_month = h.base_month
  UNION ALL
  SELECT h.base_month, 'Commission Only', h.commission_headcount, p.commission_productive
  FROM function_headcount h JOIN monthly_productive_headcount p ON p.base_month = h.base_month
)
SELECT s.original_merchant_id, s.activation_month, s.sub_function, s.merchant_count,
       c.bonus_pool / s.merchant_count AS bonus_cost, c.other_pool / s.merchant_count AS non_commission_cost,
       c.other_pool / s.merchant_count * CASE WHEN h.h = 0 THEN 0.0 ELSE CAST(h.p AS DOUBLE) / h.h END AS productive_cost,
       c.other_pool / s.merchant_count * CASE WHEN h.h = 0 THEN 0.0 ELSE CAST(h.h - h.p AS DOUBLE) / h.h END
         AS non_productive_cost
FROM served s
LEFT JOIN pools c ON c.period = s.activation_month AND c.sub_function = s.sub_function
LEFT JOIN heads h ON h.base_month = s.activation_month AND h.sub_function = s.sub_function
