-- Per purchase month: payment rows, installment rows, their share of paid value and mean installments.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
p AS (SELECT strftime(b.t, '%Y-%m') AS order_month, p.payment_installments AS n, p.payment_value AS v
      FROM raw_order_payments p JOIN b ON p.order_id = b.order_id),
g AS (SELECT order_month, count(*) AS payment_rows, count(*) FILTER (WHERE n > 1) AS installment_rows,
             CAST(coalesce(sum(v) FILTER (WHERE n > 1), 0) * 100 AS HUGEINT) AS split_c, CAST(sum(v) * 100 AS HUGEINT) AS all_c,
             CAST(sum(n) FILTER (WHERE n > 1) AS HUGEINT) AS k FROM p GROUP BY order_month)
SELECT order_month, payment_rows, installment_rows,
       CAST(CASE WHEN all_c = 0 OR all_c IS NULL THEN NULL
            ELSE sign(split_c) * sign(all_c) * ((2 * abs(split_c) * 10000 + abs(all_c)) // (2 * abs(all_c))) * 0.01 END AS DECIMAL(5,2)) AS installment_value_share,
       CAST(CASE WHEN installment_rows = 0 THEN NULL
            ELSE ((200 * k + installment_rows) // (2 * installment_rows)) * 0.01 END AS DECIMAL(7,2)) AS avg_installments
FROM g
