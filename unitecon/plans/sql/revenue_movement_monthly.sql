-- Every merchant in every month, which states the movements directly but only suits small tables.
WITH monthly AS (
  SELECT original_merchant_id, date_trunc('month', month) AS month,
         sum(coalesce(processing_revenue, 0) + coalesce(software_revenue, 0)) AS revenue
  FROM (SELECT DISTINCT * FROM revenue_rollforward WHERE lookback_period = 'Month') GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM monthly
), filled AS (
  SELECT c.original_merchant_id, d.month, coalesce(v.revenue, 0) AS r
  FROM (SELECT DISTINCT original_merchant_id FROM monthly) c CROSS JOIN months d
  LEFT JOIN monthly v ON v.original_merchant_id = c.original_merchant_id AND v.month = d.month
), changes AS (
  SELECT month, r, coalesce(lag(r) OVER life, 0) AS p,
         coalesce(bool_or(r <> 0) OVER (life ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS seen
  FROM filled WINDOW life AS (PARTITION BY original_merchant_id ORDER BY month)
), sums AS (
  SELECT month, sum(p) AS opening, coalesce(sum(r) FILTER (WHERE p = 0 AND r <> 0 AND NOT seen), 0) AS new,
         coalesce(sum(r) FILTER (WHERE p = 0 AND r <> 0 AND seen), 0) AS returned,
         coalesce(sum(r - p) FILTER (WHERE p <> 0 AND r <> 0 AND r > p), 0) AS expansion,
         coalesce(sum(r - p) FILTER (WHERE p <> 0 AND r <> 0 AND r < p), 0) AS contraction,
         coalesce(sum(r - p) FILTER (WHERE p <> 0 AND r = 0), 0) AS lost, sum(r) AS closing,
         count(*) FILTER (WHERE p = 0 AND r <> 0 AND NOT seen) AS new_count, count(*) FILTER (WHERE p <> 0 AND r = 0) AS lost_count
  FROM changes GROUP BY month
)
SELECT CAST(month AS DATE) AS month, CAST(opening AS DECIMAL(38, 2)) AS opening_revenue, CAST(new AS DECIMAL(38, 2)) AS new_revenue,
       CAST(returned AS DECIMAL(38, 2)) AS returned_revenue, CAST(expansion AS DECIMAL(38, 2)) AS expansion_revenue,
       CAST(contraction AS DECIMAL(38, 2)) AS contraction_revenue, CAST(lost AS DECIMAL(38, 2)) AS lost_revenue,
       CAST(closing AS DECIMAL(38, 2)) AS closing_revenue, new_count, lost_count,
       CASE WHEN opening > 0 THEN CAST(opening + expansion + contraction + lost AS DOUBLE) / CAST(opening AS DOUBLE) END AS retention
FROM sums
