-- Per customer over current order versions: orders, first and last purchase, delivered, paid.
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
p AS (SELECT order_id, sum(payment_value) AS paid FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT v.customer_id, count(*) AS orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(22,2)) AS total_paid
FROM v LEFT JOIN p ON v.order_id = p.order_id
WHERE v.customer_id IS NOT NULL
GROUP BY v.customer_id
