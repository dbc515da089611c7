-- Daily paid value by purchase date with a trailing seven-day sum.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
d AS (SELECT CAST(b.t AS DATE) AS purchase_date, count(DISTINCT p.order_id) AS orders, sum(payment_value) AS gmv
      FROM raw_order_payments p JOIN b ON p.order_id = b.order_id GROUP BY 1)
SELECT d.purchase_date, d.orders, CAST(d.gmv AS DECIMAL(20,2)) AS gmv,
       CAST((SELECT sum(e.gmv) FROM d e WHERE e.purchase_date BETWEEN d.purchase_date - 6 AND d.purchase_date) AS DECIMAL(22,2)) AS gmv_7d
FROM d
