-- Orders and paid value by weekday (1 = Monday) and hour of the earliest purchase time.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS orders,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(22,2)) AS gmv
FROM b LEFT JOIN p ON b.order_id = p.order_id GROUP BY 1, 2
