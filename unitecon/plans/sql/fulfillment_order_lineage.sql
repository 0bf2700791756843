SELECT f.transaction_id AS fulfillment_id, f.customer_id, f.merchant_id, f.document_number,
       CAST(f.created_at AS DATE) AS fulfillment_date, CAST(date_trunc('month', f.created_at) AS DATE) AS fulfillment_month,
       o.document_number AS sales_order, o.ship_date AS so_ship_date, o.actual_ship_date AS so_actual_ship_date,
       o.order_type
FROM erp_transactions f
LEFT JOIN erp_transactions o ON o.transaction_id = f.created_from_id
WHERE f.record_type = 'itemfulfillment'
