WITH orders AS (SELECT * FROM erp_transactions WHERE record_type = 'salesorder'),
ordered AS (
  SELECT transaction_id AS order_id, sum(quantity) AS quantity, sum(coalesce(quantity * rate, 0)) AS amount
  FROM erp_lines GROUP BY transaction_id
), invoiced AS (
  SELECT i.created_from_id AS order_id, sum(coalesce(l.quantity * l.rate, 0)) AS amount
  FROM erp_transactions i JOIN erp_lines l ON l.transaction_id = i.transaction_id
  WHERE i.record_type = 'invoice' GROUP BY i.created_from_id
), shipped AS (
  SELECT f.created_from_id AS order_id, -sum(c.quantity) AS quantity, -sum(coalesce(c.cogs_amount, 0)) AS cost
  FROM fulfillment_cogs c JOIN erp_transactions f ON f.transaction_id = c.fulfillment_id GROUP BY f.created_from_id
)
SELECT t.transaction_id AS order_id, CAST(date_trunc('month', t.created_at) AS DATE) AS order_month, t.merchant_id, t.order_type,
       CAST(coalesce(o.quantity, 0) AS DECIMAL(38, 2)) AS ordered_quantity, CAST(coalesce(o.amount, 0) AS DECIMAL(38, 4)) AS ordered_amount,
       CAST(coalesce(i.amount, 0) AS DECIMAL(38, 4)) AS invoiced_amount, CAST(coalesce(s.quantity, 0) AS DECIMAL(38, 2)) AS shipped_quantity,
       CAST(coalesce(s.cost, 0) AS DECIMAL(38, 4)) AS shipped_cost,
       CAST(coalesce(o.quantity, 0) - coalesce(s.quantity, 0) AS DECIMAL(38, 2)) AS open_quantity,
       CAST(coalesce(i.amount, 0) - coalesce(s.cost, 0) AS DECIMAL(38, 4)) AS margin
FROM orders t
LEFT JOIN ordered o ON o.order_id = t.transaction_id
LEFT JOIN invoiced i ON i.order_id = t.transaction_id
LEFT JOIN shipped s ON s.order_id = t.transaction_id
