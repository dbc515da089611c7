-- Items, sales and freight between every pair of seller state and buyer state.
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
g AS (
  SELECT s.seller_state, c.customer_state, count(*) AS item_rows, count(DISTINCT i.order_id) AS orders,
         CAST(coalesce(sum(price), 0) * 100 AS HUGEINT) AS r, CAST(coalesce(sum(freight_value), 0) * 100 AS HUGEINT) AS f
  FROM raw_order_items i JOIN v ON i.order_id = v.order_id
  LEFT JOIN seller_now s ON i.seller_id = s.seller_id LEFT JOIN customer_now c ON v.customer_id = c.customer_id
  GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(r) OVER (PARTITION BY customer_state) AS HUGEINT) AS spent FROM g)
SELECT seller_state, customer_state, item_rows, orders, CAST(r * 0.01 AS DECIMAL(20,2)) AS revenue, CAST(f * 0.01 AS DECIMAL(20,2)) AS freight,
       CAST(((20000 * f + r) // nullif(2 * r, 0)) * 0.01 AS DECIMAL(15,2)) AS freight_pct,
       CAST(((20000 * r + spent) // nullif(2 * spent, 0)) * 0.01 AS DECIMAL(5,2)) AS buyer_share
FROM t
