-- Daily paid value with payments purchased before their load's watermark counted as late.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
p AS (SELECT p.etl_time, p.payment_value, b.t FROM raw_order_payments p JOIN b ON p.order_id = b.order_id),
s AS (SELECT etl_time, max(t) AS m FROM p GROUP BY etl_time),
w AS (SELECT etl_time, max(m) OVER (ORDER BY etl_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 DAYS AS mark FROM s),
x AS (SELECT p.*, coalesce(p.t < w.mark, false) AS late FROM p JOIN w ON p.etl_time = w.etl_time)
SELECT CASE WHEN late THEN NULL ELSE CAST(t AS DATE) END AS purchase_date, count(*) AS payments,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS gmv
FROM x GROUP BY 1
