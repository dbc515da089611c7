-- Per repeat buyer's later orders: the previous order and the calendar days since it.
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
b AS (SELECT customer_id, order_id, order_purchase_timestamp AS t FROM v
      WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
s AS (SELECT *, lag(order_id) OVER w AS previous_order_id, lag(t) OVER w AS prev_t,
             row_number() OVER w AS n
      FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY t, order_id))
SELECT customer_id, order_id, previous_order_id, CAST(n AS INTEGER) AS order_no,
       CAST(date_diff('day', CAST(prev_t AS DATE), CAST(t AS DATE)) AS INTEGER) AS gap_days
FROM s WHERE n > 1
