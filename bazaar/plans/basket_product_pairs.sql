-- Product pairs bought together in at least three orders, with lift.
WITH b AS (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS total FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, p.orders, na.k AS orders_a, nb.k AS orders_b,
       CAST(p.orders AS DOUBLE) * t.total / (CAST(na.k AS DOUBLE) * nb.k) AS lift
FROM p JOIN n na ON p.product_a = na.product_id JOIN n nb ON p.product_b = nb.product_id, t
