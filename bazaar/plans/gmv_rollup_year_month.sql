-- Paid value and orders by purchase year and month, with year subtotals and a total.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
p AS (SELECT CAST(year(b.t) AS INTEGER) AS y, CAST(month(b.t) AS INTEGER) AS m, p.order_id, payment_value
      FROM raw_order_payments p JOIN b ON p.order_id = b.order_id)
SELECT 'month' AS level, y AS purchase_year, m AS purchase_month, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS gmv FROM p GROUP BY y, m
UNION ALL SELECT 'year', y, NULL, count(DISTINCT order_id), CAST(sum(payment_value) AS DECIMAL(22,2)) FROM p GROUP BY y
UNION ALL SELECT 'total', NULL, NULL, count(DISTINCT order_id), CAST(sum(payment_value) AS DECIMAL(22,2)) FROM p
