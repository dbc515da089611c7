-- Per purchase month: orders, buyers, first-time buyers and returning buyers.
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
b AS (SELECT customer_id, strftime(order_purchase_timestamp, '%Y-%m') AS m FROM v
      WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first_m FROM b GROUP BY customer_id)
SELECT b.m AS order_month, count(*) AS orders, count(DISTINCT b.customer_id) AS customers,
       count(DISTINCT b.customer_id) FILTER (WHERE b.m = f.first_m) AS new_customers,
       count(DISTINCT b.customer_id) - count(DISTINCT b.customer_id) FILTER (WHERE b.m = f.first_m) AS returning_customers
FROM b JOIN f ON b.customer_id = f.customer_id
GROUP BY b.m
