-- Per payment type and installments: rows, orders, amount and mean row value.
WITH g AS (SELECT payment_type, payment_installments, count(*) AS payment_rows, count(DISTINCT order_id) AS orders,
                  sum(payment_value) AS amount, CAST(sum(payment_value) * 100 AS HUGEINT) AS c
           FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY 1, 2)
SELECT payment_type, payment_installments, payment_rows, orders, CAST(amount AS DECIMAL(20,2)) AS amount,
       CAST(sign(c) * ((2 * abs(c) + payment_rows) // (2 * payment_rows)) * 0.01 AS DECIMAL(12,2)) AS avg_amount
FROM g
