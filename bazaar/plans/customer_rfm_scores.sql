-- Recency, frequency and monetary quintile scores of customers with a purchase.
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
p AS (SELECT order_id, sum(payment_value) AS paid FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
h AS (SELECT v.customer_id, count(*) AS orders, max(order_purchase_timestamp) AS last_purchase,
             CAST(coalesce(sum(p.paid), 0) AS DECIMAL(22,2)) AS total_paid
      FROM v LEFT JOIN p ON v.order_id = p.order_id WHERE v.customer_id IS NOT NULL GROUP BY v.customer_id),
k AS (SELECT *, CAST(date_diff('day', CAST(last_purchase AS DATE), (SELECT max(CAST(last_purchase AS DATE)) FROM h WHERE last_purchase IS NOT NULL) + 1) AS INTEGER) AS recency_days
      FROM h WHERE last_purchase IS NOT NULL),
s AS (SELECT customer_id, recency_days, orders AS frequency, total_paid AS monetary,
             CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC, customer_id ASC) AS INTEGER) AS r_score,
             CAST(6 - ntile(5) OVER (ORDER BY orders DESC, customer_id ASC) AS INTEGER) AS f_score,
             CAST(6 - ntile(5) OVER (ORDER BY total_paid DESC, customer_id ASC) AS INTEGER) AS m_score
      FROM k)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
