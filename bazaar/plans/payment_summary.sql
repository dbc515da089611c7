-- Per payment type: distinct orders, total, exact mean, installment rows and rate.
WITH p AS (SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL),
g AS (
  SELECT payment_type,
         count(DISTINCT order_id) AS n_orders,
         sum(payment_value) AS total,
         CAST(sum(payment_value) * 100 AS HUGEINT) AS cents,
         count(payment_value) AS n_values,
         count(*) FILTER (WHERE payment_installments > 1) AS inst
  FROM p GROUP BY payment_type)
SELECT payment_type,
       CAST(n_orders AS INTEGER) AS total_orders,
       CAST(total AS DECIMAL(15,2)) AS total_amount,
       CAST(sign(cents) * ((2 * abs(cents) + n_values) // nullif(2 * n_values, 0)) * 0.01 AS DECIMAL(10,2)) AS avg_amount,
       CAST(inst AS INTEGER) AS installment_cnt,
       CAST(((20000 * inst + n_orders) // nullif(2 * n_orders, 0)) * 0.01 AS DECIMAL(5,2)) AS installment_rate
FROM g
