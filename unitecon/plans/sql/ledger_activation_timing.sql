SELECT lm.period, lm.pnl_l1, lm.pnl_l3, lm.sub_function,
       CAST(coalesce(sum(lm.amount) FILTER (WHERE l.activation_month = lm.period), 0) AS DECIMAL(38, 2)) AS same_month_amount,
       CAST(coalesce(sum(lm.amount) FILTER (WHERE l.activation_month < lm.period), 0) AS DECIMAL(38, 2)) AS activated_earlier_amount,
       CAST(coalesce(sum(lm.amount) FILTER (WHERE l.activation_month > lm.period), 0) AS DECIMAL(38, 2)) AS activated_later_amount,
       CAST(coalesce(sum(lm.amount) FILTER (WHERE l.original_merchant_id IS NOT NULL AND l.activation_month IS NULL), 0)
            AS DECIMAL(38, 2)) AS not_activated_amount,
       CAST(coalesce(sum(lm.amount) FILTER (WHERE l.original_merchant_id IS NULL), 0) AS DECIMAL(38, 2)) AS no_merchant_amount,
       CAST(sum(lm.amount) AS DECIMAL(38, 2)) AS total_amount
FROM ledger_monthly lm
LEFT JOIN merchant_ids m ON m.merchant_id = lm.merchant_id
LEFT JOIN merchant_lifecycle l ON l.original_merchant_id = m.original_merchant_id
GROUP BY lm.period, lm.pnl_l1, lm.pnl_l3, lm.sub_function
