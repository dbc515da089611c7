-- Cohorts by first purchase month: active buyers and retention at each later month.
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
b AS (SELECT customer_id, order_purchase_timestamp AS t FROM v
      WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT customer_id, min(t) AS first_t FROM b GROUP BY customer_id),
a AS (SELECT strftime(f.first_t, '%Y-%m') AS cohort_month,
             CAST((year(b.t) * 12 + month(b.t)) - (year(f.first_t) * 12 + month(f.first_t)) AS INTEGER) AS months_since,
             b.customer_id
      FROM b JOIN f ON b.customer_id = f.customer_id),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM a GROUP BY cohort_month),
g AS (SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active FROM a GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, s.cohort_size, g.active,
       CAST(((20000 * g.active + s.cohort_size) // (2 * s.cohort_size)) * 0.01 AS DECIMAL(5,2)) AS retention
FROM g JOIN s ON g.cohort_month = s.cohort_month
