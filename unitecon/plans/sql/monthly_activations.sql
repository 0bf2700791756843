SELECT s.base_month,
       CAST(count(CASE WHEN d.approved_vertical = 'Restaurant' AND d.sales_channel <> 'Dealer' THEN 1 END) AS BIGINT)
         AS non_dealer_restaurant,
       CAST(count(CASE WHEN d.approved_vertical = 'Express' AND d.sales_channel <> 'Dealer' THEN 1 END) AS BIGINT)
         AS non_dealer_express,
       CAST(count(CASE WHEN d.approved_vertical = 'SMB' AND d.sales_channel <> 'Dealer' THEN 1 END) AS BIGINT)
         AS non_dealer_smb,
       CAST(count(CASE WHEN d.approved_vertical = 'Restaurant' AND d.sales_channel = 'Dealer' THEN 1 END) AS BIGINT)
         AS dealer_restaurant,
       CAST(count(CASE WHEN d.approved_vertical = 'Express' AND d.sales_channel = 'Dealer' THEN 1 END) AS BIGINT)
         AS dealer_express,
       CAST(count(CASE WHEN d.approved_vertical = 'SMB' AND d.sales_channel = 'Dealer' THEN 1 END) AS BIGINT)
         AS dealer_smb,
       CAST(count(DISTINCT d.original_merchant_id) AS BIGINT) AS activated_total
FROM spine s
LEFT JOIN merchant_dimension d ON d.activation_month = s.base_month AND d.activated_arr > 0
GROUP BY s.base_month
