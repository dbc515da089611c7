-- Per seller over the current versions of the orders it served.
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
s AS (SELECT DISTINCT seller_id, order_id FROM raw_order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL),
x AS (SELECT s.seller_id, v.order_delivered_customer_date IS NOT NULL AS arrived,
             v.order_delivered_customer_date > v.order_estimated_delivery_date AS late,
             date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS dd
      FROM s JOIN v ON s.order_id = v.order_id),
g AS (SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE arrived) AS delivered,
             count(*) FILTER (WHERE late) AS late, CAST(sum(dd) AS HUGEINT) AS sd, count(dd) AS k FROM x GROUP BY seller_id)
SELECT seller_id, orders, delivered, late,
       CAST(((20000 * late + delivered) // nullif(2 * delivered, 0)) * 0.01 AS DECIMAL(7,2)) AS late_rate,
       CAST(sign(sd) * ((200 * abs(sd) + k) // nullif(2 * k, 0)) * 0.01 AS DECIMAL(9,2)) AS avg_deliver_days
FROM g
