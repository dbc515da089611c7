-- Order share and ranks of each payment type.
WITH p AS (SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL),
s AS (SELECT payment_type, count(DISTINCT order_id) AS n,
             CAST(sum(payment_value) * 100 AS HUGEINT) AS cents, count(payment_value) AS k,
             count(*) FILTER (WHERE payment_installments > 1) AS inst
      FROM p GROUP BY payment_type),
a AS (SELECT *, CASE WHEN k > 0 THEN sign(cents) * ((2 * abs(cents) + k) // (2 * k)) END AS avg_cents, sum(n) OVER () AS total FROM s)
SELECT payment_type,
       CAST(((20000 * n + total) // (2 * total)) * 0.01 AS DECIMAL(5,2)) AS order_share,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS order_rank,
       CAST(rank() OVER (ORDER BY avg_cents DESC NULLS LAST) AS INTEGER) AS avg_amount_rank,
       CAST(((20000 * inst + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS installment_rate
FROM a
