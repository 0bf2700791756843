SELECT c.original_merchant_id, l.first_full_month,
       CAST(sum(CASE WHEN c.fulfillment_month <= l.first_full_month THEN c.cogs_amount END) AS DECIMAL(38, 4))
         AS activation_cogs,
       CAST(sum(CASE WHEN c.fulfillment_month > l.first_full_month THEN c.cogs_amount END) AS DECIMAL(38, 4))
         AS replacement_cogs,
       CAST(sum(c.cogs_amount) AS DECIMAL(38, 4)) AS total_cogs,
       CAST(sum(CASE WHEN c.fulfillment_month <= l.first_full_month THEN c.quantity END) AS DECIMAL(38, 2))
         AS activation_units,
       CAST(sum(CASE WHEN c.fulfillment_month > l.first_full_month THEN c.quantity END) AS DECIMAL(38, 2))
         AS replacement_units,
       CAST(count(*) AS BIGINT) AS lines
FROM fulfillment_cogs c
LEFT JOIN merchant_lifecycle l ON l.original_merchant_id = c.original_merchant_id
WHERE c.original_merchant_id IS NOT NULL
GROUP BY c.original_merchant_id, l.first_full_month
