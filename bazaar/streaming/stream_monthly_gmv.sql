-- Paid value per month of each order's earliest purchase time, over all payment rows.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id)
SELECT strftime(b.t, '%Y-%m') AS order_month, count(*) AS payments, count(DISTINCT p.order_id) AS orders,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(22,2)) AS gmv
FROM raw_order_payments p JOIN b ON p.order_id = b.order_id GROUP BY 1
