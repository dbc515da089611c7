-- Sales, delivery, shipping discipline and review scores of every seller.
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
seller_now AS (
  SELECT seller_id, seller_state FROM (SELECT seller_id, etl_time, nullif(trim(upper(seller_state), ' '), '') AS seller_state FROM raw_sellers)
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY etl_time DESC, seller_state DESC NULLS LAST) = 1),
k AS (SELECT seller_id FROM raw_sellers UNION SELECT seller_id FROM raw_order_items),
d AS (SELECT DISTINCT seller_id, order_id FROM raw_order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL),
p AS (
  SELECT d.seller_id, count(*) AS orders, count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS delivered,
         count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late
  FROM d JOIN v ON d.order_id = v.order_id GROUP BY 1),
m AS (SELECT seller_id, sum(price) AS revenue FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY 1),
b AS (
  SELECT seller_id, count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL) AS checked,
         count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS breached
  FROM raw_order_items i JOIN v ON i.order_id = v.order_id GROUP BY 1),
w AS (
  SELECT order_id, review_score FROM raw_order_reviews WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY etl_time DESC, review_answer_timestamp DESC NULLS LAST,
          review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST) = 1),
q AS (SELECT seller_id, count(review_score) AS reviews, sum(review_score) AS total FROM d JOIN w ON d.order_id = w.order_id GROUP BY 1)
SELECT k.seller_id, seller_state AS state, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue,
       coalesce(late, 0) AS late, CAST(((20000 * late + delivered) // nullif(2 * delivered, 0)) * 0.01 AS DECIMAL(7,2)) AS late_rate,
       coalesce(checked, 0) AS checked, coalesce(breached, 0) AS breached, coalesce(reviews, 0) AS reviews,
       CAST(((200 * total + reviews) // nullif(2 * reviews, 0)) * 0.01 AS DECIMAL(12,2)) AS avg_score
FROM k LEFT JOIN seller_now s ON k.seller_id = s.seller_id LEFT JOIN p ON k.seller_id = p.seller_id LEFT JOIN m ON k.seller_id = m.seller_id
     LEFT JOIN b ON k.seller_id = b.seller_id LEFT JOIN q ON k.seller_id = q.seller_id
WHERE k.seller_id IS NOT NULL
