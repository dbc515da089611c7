-- Per seller and purchase month of the order's earliest purchase time.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id)
SELECT i.seller_id, strftime(b.t, '%Y-%m') AS order_month, count(*) AS item_rows, count(DISTINCT i.order_id) AS orders,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(coalesce(sum(freight_value), 0) AS DECIMAL(20,2)) AS freight
FROM raw_order_items i JOIN b ON i.order_id = b.order_id GROUP BY 1, 2
