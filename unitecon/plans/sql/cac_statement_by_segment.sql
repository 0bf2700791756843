SELECT s.activation_month, d.approved_vertical, d.sales_channel, d.lead_source, s.metric_index, s.metric_label,
       CAST(count(*) AS BIGINT) AS merchant_count, CAST(count(s.metric_value) AS BIGINT) AS valued_count,
       sum(s.metric_value) AS metric_total
FROM merchant_cac_statement s
JOIN merchant_dimension d ON d.original_merchant_id = s.original_merchant_id
WHERE s.is_defined
GROUP BY ALL
