-- Top ten products by revenue per purchase month, ties kept.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
s AS (SELECT i.product_id, strftime(b.t, '%Y-%m') AS order_month, count(*) AS units,
             CAST(sum(price) AS DECIMAL(20,2)) AS revenue
      FROM raw_order_items i JOIN b ON i.order_id = b.order_id WHERE i.product_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY order_month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM s)
SELECT order_month, product_id, revenue, units, revenue_rank FROM k WHERE revenue_rank <= 10
