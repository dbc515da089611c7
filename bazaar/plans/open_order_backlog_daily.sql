-- Per day: purchases, arrivals, and orders open and overdue at its end, counted order by order.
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
x AS (SELECT CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_customer_date AS DATE) AS arrived,
             CAST(order_estimated_delivery_date AS DATE) AS promised
      FROM v WHERE order_purchase_timestamp IS NOT NULL
               AND coalesce(lower(trim(order_status)), '') NOT IN ('canceled', 'unavailable')),
d AS (SELECT bought AS day FROM x UNION SELECT arrived FROM x WHERE arrived IS NOT NULL)
SELECT day, count(*) FILTER (WHERE bought = day) AS purchased, count(*) FILTER (WHERE arrived = day) AS delivered,
       count(*) FILTER (WHERE bought <= day AND (arrived IS NULL OR arrived > day)) AS open_orders,
       count(*) FILTER (WHERE bought <= day AND (arrived IS NULL OR arrived > day) AND promised < day) AS overdue_orders
FROM d CROSS JOIN x GROUP BY day
