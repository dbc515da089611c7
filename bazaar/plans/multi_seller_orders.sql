-- Orders with items from two or more sellers.
SELECT order_id, count(DISTINCT seller_id) AS sellers, count(*) AS item_rows, count(DISTINCT order_item_id) AS distinct_items,
       CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS amount
FROM raw_order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT seller_id) >= 2
