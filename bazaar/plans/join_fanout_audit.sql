-- Completion rate counted after the order-payment join beside the order-row rate.
WITH o AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS order_month FROM raw_orders WHERE order_id IS NOT NULL),
p AS (SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL),
c AS (SELECT order_month, count(DISTINCT order_id) AS n, count(*) FILTER (WHERE order_status = 'delivered') AS done FROM o GROUP BY order_month),
j AS (SELECT o.order_month, count(*) AS pairs, count(*) FILTER (WHERE o.order_status = 'delivered') AS done_pairs
      FROM o JOIN p ON o.order_id = p.order_id GROUP BY o.order_month)
SELECT c.order_month, CAST(n AS BIGINT) AS orders, CAST(pairs AS BIGINT) AS joined_rows,
       CAST(((20000 * done_pairs + n) // (2 * n)) * 0.01 AS DECIMAL(15,2)) AS naive_rate,
       CAST(((20000 * done + n) // (2 * n)) * 0.01 AS DECIMAL(15,2)) AS complete_rate
FROM c JOIN j ON c.order_month = j.order_month
