-- Late-delivery rate by promised days between purchase and estimated delivery.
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
             order_estimated_delivery_date DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY order_id) AS versions
    FROM r) WHERE rn = 1),
x AS (SELECT date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS d,
             order_delivered_customer_date > order_estimated_delivery_date AS late
      FROM v WHERE order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
               AND order_delivered_customer_date IS NOT NULL),
g AS (SELECT CASE WHEN d <= 14 THEN '<=14' WHEN d <= 21 THEN '15-21' WHEN d <= 28 THEN '22-28'
                  WHEN d <= 35 THEN '29-35' ELSE '>35' END AS bucket,
             count(*) AS orders, count(*) FILTER (WHERE late) AS late FROM x GROUP BY 1)
SELECT bucket, orders, late, CAST(((20000 * late + orders) // (2 * orders)) * 0.01 AS DECIMAL(5,2)) AS late_rate FROM g
