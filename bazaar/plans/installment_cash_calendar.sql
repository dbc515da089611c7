-- Paid value by the month its installments fall due; the first takes the cents left over.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
x AS (SELECT date_trunc('month', b.t) AS bought, payment_type, CAST(payment_value * 100 AS BIGINT) AS cents,
             CASE WHEN payment_installments > 1 THEN payment_installments ELSE 1 END AS n
      FROM raw_order_payments p JOIN b ON p.order_id = b.order_id WHERE payment_value IS NOT NULL),
y AS (SELECT *, unnest(range(n)) AS k FROM x)
SELECT strftime(bought + to_months(CAST(k AS INTEGER)), '%Y-%m') AS due_month, payment_type, count(*) AS parts,
       CAST(sum(CASE WHEN k = 0 THEN cents - (n - 1) * (cents // n) ELSE cents // n END) * 0.01 AS DECIMAL(20,2)) AS due_amount,
       CAST(sum(CASE WHEN k = 0 THEN 0 ELSE cents // n END) * 0.01 AS DECIMAL(20,2)) AS later_amount
FROM y GROUP BY 1, 2
