WITH spend AS (
  SELECT period, sum(amount) AS amount FROM ledger_monthly
  WHERE cac_treatment = 'keep as CAC' AND cac_class <> 'Non CAC' AND pnl_l1 <> 'Revenue' GROUP BY period
), activated AS (
  SELECT activation_month, count(*) AS merchants, sum(activated_arr) AS arr
  FROM merchant_lifecycle WHERE activated_arr > 0 GROUP BY activation_month
), windows AS (
  SELECT base_month, coalesce((SELECT sum(amount) FROM spend WHERE period = base_month), 0) AS amount,
         coalesce((SELECT sum(merchants) FROM activated WHERE activation_month = base_month), 0) AS merchants,
         coalesce((SELECT sum(arr) FROM activated WHERE activation_month = base_month), 0) AS arr,
         coalesce((SELECT sum(amount) FROM spend
                   WHERE period IN (base_month, base_month - INTERVAL 1 MONTH, base_month - INTERVAL 2 MONTH)), 0) AS amount3,
         (SELECT sum(merchants) FROM activated
          WHERE activation_month IN (base_month, base_month - INTERVAL 1 MONTH, base_month - INTERVAL 2 MONTH)) AS merchants3,
         (SELECT sum(arr) FROM activated
          WHERE activation_month IN (base_month, base_month - INTERVAL 1 MONTH, base_month - INTERVAL 2 MONTH)) AS arr3
  FROM spine
)
SELECT base_month, CAST(amount AS DECIMAL(38, 2)) AS acquisition_spend, CAST(merchants AS BIGINT) AS activated_count,
       CAST(arr AS DECIMAL(28, 2)) AS activated_arr, CAST(amount AS DOUBLE) / nullif(CAST(merchants AS DOUBLE), 0) AS cost_per_merchant,
       CAST(amount AS DOUBLE) / nullif(CAST(arr AS DOUBLE), 0) AS cost_per_arr,
       CAST(amount3 AS DOUBLE) / nullif(CAST(merchants3 AS DOUBLE), 0) AS trailing_cost_per_merchant,
       CAST(amount3 AS DOUBLE) / nullif(CAST(arr3 AS DOUBLE), 0) AS trailing_cost_per_arr
FROM windows
