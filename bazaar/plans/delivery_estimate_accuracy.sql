-- Per purchase month: arrivals before, on and after the promised day, and the mean slack in days.
WITH r AS (
  SELECT *, (order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
          + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT
          + (order_estimated_delivery_date IS NOT NULL)::INT AS filled
  FROM raw_orders WHERE order_id IS NOT NULL AND order_id <> ''),
v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY etl_time DESC, filled DESC,
             order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM r) WHERE rn = 1),
x AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
             date_diff('day', CAST(order_delivered_customer_date AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS slack
      FROM v WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
g AS (SELECT order_month, count(*) AS orders, count(*) FILTER (WHERE slack > 0) AS early,
             count(*) FILTER (WHERE slack = 0) AS same_day, count(*) FILTER (WHERE slack < 0) AS late,
             CAST(sum(slack) AS HUGEINT) AS s FROM x GROUP BY order_month)
SELECT order_month, orders, early, same_day, late,
       CAST(sign(s) * ((200 * abs(s) + orders) // (2 * orders)) * 0.01 AS DECIMAL(9,2)) AS avg_slack_days
FROM g
