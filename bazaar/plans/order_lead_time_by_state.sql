-- Delivery time and lateness for every pair of buyer state and seller state.
WITH r AS (
  SELECT *, (order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
          + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT
          + (order_estimated_delivery_date IS NOT NULL)::INT AS filled
  FROM raw_orders WHERE order_id IS NOT NULL AND order_id <> ''),
v AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY etl_time DESC, filled DESC,
             order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST) = 1),
customer_now AS (
  SELECT customer_id, customer_state FROM (SELECT customer_id, etl_time, nullif(trim(upper(customer_state), ' '), '') AS customer_state FROM raw_customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY etl_time DESC, customer_state DESC NULLS LAST) = 1),
seller_now AS (
  SELECT seller_id, seller_state FROM (SELECT seller_id, etl_time, nullif(trim(upper(seller_state), ' '), '') AS seller_state FROM raw_sellers)
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY etl_time DESC, seller_state DESC NULLS LAST) = 1),
o AS (
  SELECT DISTINCT i.order_id, s.seller_state FROM raw_order_items i LEFT JOIN seller_now s ON i.seller_id = s.seller_id
  WHERE i.order_id IS NOT NULL),
x AS (
  SELECT c.customer_state, o.seller_state,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS lead,
         date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM v LEFT JOIN customer_now c ON v.customer_id = c.customer_id LEFT JOIN o ON v.order_id = o.order_id
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
g AS (
  SELECT customer_state, seller_state, count(*) AS orders, CAST(sum(lead) AS HUGEINT) AS sl, CAST(sum(days) AS HUGEINT) AS sd,
         count(days) AS k, count(*) FILTER (WHERE late) AS late
  FROM x GROUP BY 1, 2)
SELECT customer_state, seller_state, orders,
       CAST(sign(sl) * ((200 * abs(sl) + orders) // (2 * orders)) * 0.01 AS DECIMAL(9,2)) AS avg_lead_days,
       CAST(sign(sd) * ((200 * abs(sd) + k) // nullif(2 * k, 0)) * 0.01 AS DECIMAL(9,2)) AS avg_deliver_days,
       late, CAST(((20000 * late + orders) // (2 * orders)) * 0.01 AS DECIMAL(5,2)) AS late_rate
FROM g
