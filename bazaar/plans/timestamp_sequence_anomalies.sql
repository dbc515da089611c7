-- Current orders whose lifecycle timestamps are out of order or contradict the status.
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
f AS (SELECT order_id, order_status,
             coalesce(order_approved_at < order_purchase_timestamp, false) AS approved_before_purchase,
             coalesce(order_delivered_carrier_date < order_purchase_timestamp, false) AS carrier_before_purchase,
             coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS delivered_before_carrier,
             order_delivered_customer_date IS NOT NULL AND lower(trim(coalesce(order_status, ''))) NOT IN ('delivered', 'canceled') AS delivered_not_marked,
             lower(trim(coalesce(order_status, ''))) = 'delivered' AND order_delivered_customer_date IS NULL AS marked_not_delivered
      FROM v)
SELECT * FROM f
WHERE approved_before_purchase OR carrier_before_purchase OR delivered_before_carrier OR delivered_not_marked OR marked_not_delivered
