-- Paid value of each purchase month by the month in which it became known.
WITH p AS (
  SELECT order_id, payment_value, min(etl_time) AS loaded FROM raw_order_payments
  GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value),
o AS (
  SELECT order_id, min(order_purchase_timestamp) AS bought, min(etl_time) AS loaded FROM raw_orders
  WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
g AS (
  SELECT strftime(bought, '%Y-%m') AS order_month, strftime(greatest(p.loaded, o.loaded), '%Y-%m') AS known_month,
         count(*) AS payments, coalesce(sum(payment_value), 0) AS added
  FROM p JOIN o ON p.order_id = o.order_id GROUP BY 1, 2),
k AS (
  SELECT *, sum(added) OVER (PARTITION BY order_month ORDER BY known_month) AS known, sum(added) OVER (PARTITION BY order_month) AS final FROM g),
c AS (SELECT *, CAST(known * 100 AS HUGEINT) AS a, CAST(final * 100 AS HUGEINT) AS b FROM k)
SELECT order_month, known_month, payments, CAST(added AS DECIMAL(20,2)) AS added_gmv, CAST(known AS DECIMAL(22,2)) AS known_gmv,
       CAST(((20000 * a + b) // nullif(2 * b, 0)) * 0.01 AS DECIMAL(9,2)) AS known_pct
FROM c
