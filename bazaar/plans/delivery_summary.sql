-- Per purchase month (NULL month a group): delivered rows, mean delivery days, late rows and rate.
WITH o AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, order_status,
         date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS dd,
         CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late
  FROM raw_orders WHERE order_id IS NOT NULL),
g AS (
  SELECT order_month,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
         CAST(sum(dd) AS HUGEINT) AS s, count(dd) AS k,
         sum(late) AS late
  FROM o GROUP BY order_month)
SELECT order_month,
       CAST(delivered AS INTEGER) AS total_delivered,
       CAST(sign(s) * ((200 * abs(s) + k) // nullif(2 * k, 0)) * 0.01 AS DECIMAL(5,2)) AS avg_delivery_days,
       CAST(late AS INTEGER) AS late_orders,
       CAST(((20000 * late + delivered) // nullif(2 * delivered, 0)) * 0.01 AS DECIMAL(5,2)) AS late_rate
FROM g
