SELECT a.original_merchant_id, a.activation_month, CAST(k.metric_index AS INTEGER) AS metric_index,
       k.metric_label,
       CASE k.metric_index
         WHEN 1 THEN CAST(r.services_revenue AS DOUBLE)
         WHEN 2 THEN CAST(r.activation_hardware_revenue AS DOUBLE)
         WHEN 3 THEN 0.0
         WHEN 4 THEN CAST(r.replacement_hardware_revenue AS DOUBLE)
         WHEN 5 THEN CAST(r.activation_shipping_revenue AS DOUBLE)
         WHEN 6 THEN 0.0
         WHEN 7 THEN CAST(r.refunds AS DOUBLE)
         WHEN 18 THEN a.bonus_cost + a.productive_cost
         WHEN 19 THEN a.non_productive_cost
       END AS metric_value,
       k.metric_index IN (1, 2, 3, 4, 5, 6, 7, 18, 19) AS is_defined
FROM cac_allocation a
CROSS JOIN (SELECT i AS metric_index, list_extract([@metric_labels@], i) AS metric_label
            FROM range(1, 33) t(i)) k
LEFT JOIN merchant_revenue_phases r ON r.original_merchant_id = a.original_merchant_id
