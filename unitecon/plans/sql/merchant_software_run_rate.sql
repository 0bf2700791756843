SELECT original_merchant_id, first_full_month, first_month_software_revenue, avg_prior_software_revenue,
       estimate AS software_revenue_estimate, estimate * -0.25 AS software_cost_estimate
FROM (
  SELECT *, CASE WHEN first_month_software_revenue = 0 OR avg_prior_software_revenue < first_month_software_revenue
                 THEN avg_prior_software_revenue ELSE first_month_software_revenue END AS estimate
  FROM (
    SELECT original_merchant_id, first_full_month,
           CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Software Revenue' AND period = first_full_month THEN amount END), 0)
                AS DOUBLE) AS first_month_software_revenue,
           avg(CASE WHEN pnl_l3 = 'Software Revenue' AND amount < 0
                         AND period BETWEEN CAST(first_full_month - INTERVAL 3 MONTH AS DATE)
                                        AND CAST(first_full_month - INTERVAL 1 MONTH AS DATE)
                    THEN CAST(amount AS DOUBLE) END) AS avg_prior_software_revenue
    FROM revenue_rows
    GROUP BY original_merchant_id, first_full_month
  )
)
