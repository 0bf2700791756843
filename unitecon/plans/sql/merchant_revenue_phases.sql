SELECT original_merchant_id, first_full_month,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Hardware Revenue' AND period <= first_full_month THEN amount END), 0) AS DECIMAL(28, 2)) AS activation_hardware_revenue,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Hardware Cost Of Revenue' AND period <= first_full_month THEN amount END), 0) AS DECIMAL(28, 2)) AS activation_hardware_cost,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Shipping Revenue' AND period <= first_full_month THEN amount END), 0) AS DECIMAL(28, 2)) AS activation_shipping_revenue,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Hardware Revenue' AND period > first_full_month THEN amount END), 0) AS DECIMAL(28, 2)) AS replacement_hardware_revenue,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Hardware Cost Of Revenue' AND period > first_full_month THEN amount END), 0) AS DECIMAL(28, 2)) AS replacement_hardware_cost,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Shipping Revenue' AND period > first_full_month THEN amount END), 0) AS DECIMAL(28, 2)) AS replacement_shipping_revenue,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Shipping Cost Of Revenue' THEN amount END), 0) AS DECIMAL(28, 2)) AS shipping_cost,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Other Non-Recurring Revenue' THEN amount END), 0) AS DECIMAL(28, 2)) AS refunds,
       CAST(coalesce(sum(CASE WHEN pnl_l3 = 'Services Revenue' THEN amount END), 0) AS DECIMAL(28, 2)) AS services_revenue,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM revenue_rows
GROUP BY original_merchant_id, first_full_month
