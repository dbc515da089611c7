-- Paid value over all groupings of payment type and current order status.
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
p AS (SELECT p.payment_type, v.order_status, p.payment_value FROM raw_order_payments p JOIN v ON p.order_id = v.order_id)
SELECT payment_type, order_status, true AS by_type, true AS by_status, count(*) AS payment_rows,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS gmv FROM p GROUP BY 1, 2
UNION ALL SELECT payment_type, NULL, true, false, count(*), CAST(sum(payment_value) AS DECIMAL(22,2)) FROM p GROUP BY 1
UNION ALL SELECT NULL, order_status, false, true, count(*), CAST(sum(payment_value) AS DECIMAL(22,2)) FROM p GROUP BY 2
UNION ALL SELECT NULL, NULL, false, false, count(*), CAST(sum(payment_value) AS DECIMAL(22,2)) FROM p
