-- Payments and items without an order; orders without payments or items.
WITH o AS (SELECT order_id, count(*) AS r FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, count(*) AS r FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
i AS (SELECT order_id, count(*) AS r FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'payments_without_order' AS check_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS "rows", CAST(count(*) AS BIGINT) AS orders
  FROM p WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'items_without_order', coalesce(sum(r), 0), count(*) FROM i WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'orders_without_payment', coalesce(sum(r), 0), count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM p)
UNION ALL SELECT 'orders_without_items', coalesce(sum(r), 0), count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM i)
