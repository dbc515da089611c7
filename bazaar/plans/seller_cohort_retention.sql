-- Sellers by first sale month and how many sell again at each later month.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
a AS (SELECT DISTINCT i.seller_id, strftime(b.t, '%Y-%m') AS m FROM raw_order_items i JOIN b ON i.order_id = b.order_id
      WHERE i.seller_id IS NOT NULL),
f AS (SELECT seller_id, min(m) AS cohort_month FROM a GROUP BY seller_id),
o AS (SELECT f.cohort_month,
             CAST((CAST(substr(a.m, 1, 4) AS INTEGER) * 12 + CAST(substr(a.m, 6, 2) AS INTEGER))
                  - (CAST(substr(f.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(f.cohort_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_since
      FROM a JOIN f ON a.seller_id = f.seller_id),
g AS (SELECT cohort_month, months_since, count(*) AS active FROM o GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT g.cohort_month, g.months_since, s.cohort_size, g.active,
       CAST(((20000 * g.active + s.cohort_size) // (2 * s.cohort_size)) * 0.01 AS DECIMAL(5,2)) AS retention
FROM g JOIN s ON g.cohort_month = s.cohort_month
