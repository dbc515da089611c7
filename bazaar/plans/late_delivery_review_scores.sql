-- Review scores by days between the promised day and the arrival.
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
w AS (
  SELECT order_id, review_score FROM raw_order_reviews WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY etl_time DESC, review_answer_timestamp DESC NULLS LAST,
          review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST) = 1),
g AS (
  SELECT date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days_late,
         count(*) AS reviews, count(review_score) AS scored, sum(review_score) AS total,
         count(*) FILTER (WHERE review_score = 1) AS one_star
  FROM w JOIN v USING (order_id) GROUP BY 1)
SELECT CAST(days_late AS INTEGER) AS days_late, reviews, scored,
       CAST(CASE WHEN scored > 0 THEN ((200 * total + scored) // (2 * scored)) * 0.01 END AS DECIMAL(12,2)) AS avg_score, one_star
FROM g
