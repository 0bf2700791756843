SELECT original_merchant_id, fulfillment_month, CAST(sum(cogs_amount) AS DECIMAL(38, 4)) AS cogs_amount,
       CAST(sum(quantity) AS DECIMAL(28, 2)) AS units, CAST(count(*) AS BIGINT) AS lines
FROM fulfillment_cogs
GROUP BY original_merchant_id, fulfillment_month
