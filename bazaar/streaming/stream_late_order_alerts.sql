-- First late-delivery row per order: earliest load, then most days late, then greatest status.
WITH l AS (SELECT order_id, etl_time, order_status,
                  CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late
           FROM raw_orders
           WHERE order_id IS NOT NULL AND order_id <> '' AND order_delivered_customer_date > order_estimated_delivery_date),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY etl_time, days_late DESC, order_status DESC NULLS LAST) AS rn FROM l)
SELECT order_id, etl_time AS alert_etl_time, days_late, order_status FROM k WHERE rn = 1
