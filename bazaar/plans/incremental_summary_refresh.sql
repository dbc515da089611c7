-- Monthly summary over all rows loaded up to each load month, where it differs from the load month before.
WITH o AS (SELECT *, strftime(etl_time, '%Y-%m') AS l, strftime(order_purchase_timestamp, '%Y-%m') AS order_month
           FROM raw_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
p AS (SELECT *, strftime(etl_time, '%Y-%m') AS l FROM raw_order_payments WHERE order_id IS NOT NULL),
loads AS (SELECT DISTINCT strftime(etl_time, '%Y-%m') AS load_month FROM (SELECT etl_time FROM raw_orders UNION ALL SELECT etl_time FROM raw_order_payments)),
c AS (SELECT load_month, order_month, count(DISTINCT order_id) AS n, count(*) FILTER (WHERE order_status = 'delivered') AS done,
             count(*) FILTER (WHERE order_status = 'canceled') AS cancel
      FROM loads JOIN o ON o.l <= load_month GROUP BY ALL),
g AS (SELECT load_month, order_month, sum(payment_value) AS gmv
      FROM o JOIN p USING (order_id) JOIN loads ON o.l <= load_month AND p.l <= load_month GROUP BY ALL),
m AS (SELECT load_month, order_month, n, done, cancel, gmv, (n, done, cancel, gmv) AS now,
             lag((n, done, cancel, gmv)) OVER (PARTITION BY order_month ORDER BY load_month) AS before
      FROM c JOIN g USING (load_month, order_month))
SELECT load_month, order_month, n::INTEGER AS total_orders, done::INTEGER AS completed_orders,
       cancel::INTEGER AS canceled_orders, gmv::DECIMAL(15,2) AS monthly_gmv
FROM m WHERE now IS DISTINCT FROM before
