-- Per purchase month on both sides of the order-payment join: counts, rates, GMV.
WITH o AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS order_month FROM raw_orders WHERE order_id IS NOT NULL),
p AS (SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL),
c AS (
  SELECT order_month, count(DISTINCT order_id) AS n,
         count(*) FILTER (WHERE order_status = 'delivered') AS done,
         count(*) FILTER (WHERE order_status = 'canceled') AS cancel
  FROM o GROUP BY order_month),
g AS (
  SELECT o.order_month, sum(p.payment_value) AS gmv
  FROM o JOIN p ON o.order_id = p.order_id GROUP BY o.order_month)
SELECT c.order_month,
       CAST(n AS INTEGER) AS total_orders,
       CAST(done AS INTEGER) AS completed_orders,
       CAST(cancel AS INTEGER) AS canceled_orders,
       CAST(((20000 * done + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS complete_rate,
       CAST(((20000 * cancel + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS cancel_rate,
       CAST(gmv AS DECIMAL(15,2)) AS monthly_gmv
FROM c JOIN g ON c.order_month = g.order_month
