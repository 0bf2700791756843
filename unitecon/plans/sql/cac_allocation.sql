SELECT *,
       productive_cost + non_productive_cost + bonus_cost AS deal_cost
FROM (
  SELECT o.original_merchant_id, o.activation_month, o.lead_source, o.activated_arr,
         b.month_bdr_merchant_count AS bdr_merchant_count, b.month_bdr_activated_arr, b.month_referral_count,
         c.bdr_non_commission_pool, c.bdr_bonus_pool, c.referral_pool,
         CASE WHEN o.lead_source = 'BDR' THEN
              CASE WHEN h.bdr_headcount IS NULL OR p.bdr_productive IS NULL THEN NULL
                   WHEN h.bdr_headcount = 0 THEN 0.0
                   ELSE CAST(p.bdr_productive AS DOUBLE) / h.bdr_headcount END END AS productive_pct,
         CASE WHEN o.lead_source = 'BDR' THEN
              CASE WHEN h.bdr_headcount IS NULL OR p.bdr_productive IS NULL THEN NULL
                   WHEN h.bdr_headcount = 0 THEN 0.0
                   ELSE CAST(h.bdr_headcount - p.bdr_productive AS DOUBLE) / h.bdr_headcount END END
           AS non_productive_pct,
         CASE WHEN b.month_bdr_merchant_count IS NULL THEN NULL
              WHEN b.month_bdr_merchant_count = 0 THEN 0.0
              ELSE (CASE WHEN o.lead_source = 'BDR' THEN 1.0 ELSE 0.0 END) / b.month_bdr_merchant_count END AS bdr_share,
         CASE WHEN b.month_bdr_activated_arr IS NULL THEN NULL
              WHEN b.month_bdr_activated_arr = 0 THEN 0.0
              ELSE CAST(CASE WHEN o.lead_source = 'BDR' THEN o.activated_arr ELSE 0 END AS DOUBLE)
                   / CAST(b.month_bdr_activated_arr AS DOUBLE) END AS arr_share,
         CASE WHEN b.month_referral_count IS NULL THEN NULL
              WHEN b.month_referral_count = 0 THEN 0.0
              ELSE (CASE WHEN o.lead_source = 'Merchant Referral' THEN 1.0 ELSE 0.0 END) / b.month_referral_count END
           AS referral_share
  FROM acquisition_cohort o
  LEFT JOIN cohort_month_totals b
         ON b.activation_month = o.activation_month AND b.approved_vertical = o.approved_vertical
        AND b.sales_channel = o.sales_channel AND b.lead_source = o.lead_source
  LEFT JOIN acquisition_cost_pools c ON c.period = o.activation_month
  LEFT JOIN function_headcount h ON h.base_month = o.activation_month
  LEFT JOIN monthly_productive_headcount p ON p.base_month = o.activation_month
) x,
LATERAL (SELECT x.bdr_share * CAST(x.bdr_non_commission_pool AS DOUBLE) * x.productive_pct AS productive_cost,
                x.bdr_share * CAST(x.bdr_non_commission_pool AS DOUBLE) * x.non_productive_pct AS non_productive_cost,
                x.bdr_share * CAST(x.bdr_bonus_pool AS DOUBLE) AS bonus_cost,
                x.arr_share * CAST(x.bdr_bonus_pool AS DOUBLE) AS bonus_cost_by_arr,
                x.referral_share * CAST(x.referral_pool AS DOUBLE) AS referral_cost)
