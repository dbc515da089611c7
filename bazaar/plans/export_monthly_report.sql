-- Months of the monthly order summary beside their delivery summary figures.
WITH o AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
                  date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS dd,
                  CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late
           FROM raw_orders WHERE order_id IS NOT NULL),
p AS (SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL),
c AS (SELECT order_month, count(DISTINCT order_id) AS n, count(*) FILTER (WHERE order_status = 'delivered') AS done,
             count(*) FILTER (WHERE order_status = 'canceled') AS cancel, CAST(sum(dd) AS HUGEINT) AS s, count(dd) AS k,
             sum(late) AS late
      FROM o GROUP BY order_month),
g AS (SELECT o.order_month, sum(p.payment_value) AS gmv FROM o JOIN p ON o.order_id = p.order_id GROUP BY o.order_month)
SELECT c.order_month, CAST(n AS INTEGER) AS total_orders,
       CAST(((20000 * done + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS complete_rate,
       CAST(((20000 * cancel + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS cancel_rate,
       CAST(gmv AS DECIMAL(15,2)) AS monthly_gmv,
       CAST(done AS INTEGER) AS total_delivered,
       CAST(sign(s) * ((200 * abs(s) + k) // nullif(2 * k, 0)) * 0.01 AS DECIMAL(5,2)) AS avg_delivery_days,
       CAST(((20000 * late + done) // nullif(2 * done, 0)) * 0.01 AS DECIMAL(5,2)) AS late_rate
FROM c JOIN g ON c.order_month = g.order_month
