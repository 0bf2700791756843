WITH merchants AS (
  SELECT u.original_merchant_id, u.activation_month, u.lead_source,
         coalesce(u.deal_cost, 0) + coalesce(u.referral_cost, 0) + coalesce(u.implementation_cost, 0)
           + coalesce(CAST(u.commissions_direct AS DOUBLE), 0) AS cost,
         u.lead_source = 'BDR' AND u.deal_cost IS NULL AS uncosted
  FROM merchant_unit_economics u
  WHERE u.original_merchant_id IN (SELECT original_merchant_id FROM acquisition_cohort)
    AND u.activation_month IN (SELECT base_month FROM spine)
), revenue AS (
  SELECT m.original_merchant_id, m.activation_month, m.lead_source,
         date_diff('month', m.activation_month, r.month) AS age_months,
         coalesce(r.processing_revenue, 0) + coalesce(r.software_revenue, 0) AS revenue
  FROM merchants m
  JOIN (SELECT DISTINCT * FROM revenue_rollforward WHERE lookback_period = 'Month') r
    ON r.original_merchant_id = m.original_merchant_id
  WHERE r.month >= m.activation_month
), ages AS (SELECT DISTINCT activation_month, lead_source, age_months FROM revenue),
to_date AS (
  SELECT a.activation_month, a.lead_source, a.age_months, m.original_merchant_id, m.cost, m.uncosted,
         coalesce(sum(r.revenue), 0) AS revenue
  FROM ages a
  JOIN merchants m ON m.activation_month = a.activation_month AND m.lead_source = a.lead_source
  LEFT JOIN revenue r ON r.original_merchant_id = m.original_merchant_id AND r.age_months <= a.age_months
  GROUP BY ALL
)
SELECT activation_month, lead_source, CAST(age_months AS INTEGER) AS age_months, count(*) AS merchant_count,
       sum(cost) AS cost_total, count(*) FILTER (WHERE uncosted) AS uncosted_count,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue_to_date,
       CASE WHEN sum(cost) > 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(cost) END AS recovered_share,
       count(*) FILTER (WHERE CAST(revenue AS DOUBLE) >= cost) AS recovered_count
FROM to_date
GROUP BY activation_month, lead_source, age_months
