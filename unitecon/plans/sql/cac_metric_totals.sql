SELECT activation_month, metric_index, metric_label, CAST(count(metric_value) AS BIGINT) AS merchants_with_value,
       sum(metric_value) AS metric_total
FROM merchant_cac_statement
WHERE is_defined
GROUP BY activation_month, metric_index, metric_label
