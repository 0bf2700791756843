SELECT f.fulfillment_id, l.line_number, f.fulfillment_month, f.merchant_id, m.original_merchant_id, m.plan_category,
       m.agent_id, f.sales_order, f.order_type, l.item_id, l.item_name, l.item_display_name, l.item_type, l.quantity,
       CAST(l.quantity * l.rate AS DECIMAL(37, 4)) AS cogs_amount
FROM erp_lines l
JOIN fulfillment_order_lineage f ON f.fulfillment_id = l.transaction_id
LEFT JOIN merchant_ids m ON m.merchant_id = f.merchant_id
WHERE l.is_cogs = 'T' AND l.quantity <= -1
