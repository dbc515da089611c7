-- Current version of each order: latest load, then most complete row, then greatest values.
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
    FROM r) WHERE rn = 1)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       etl_time, versions
FROM v
