-- Per purchase month and payment type: orders, amount and share of the month.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
g AS (SELECT strftime(b.t, '%Y-%m') AS order_month, p.payment_type, count(DISTINCT p.order_id) AS orders,
             sum(payment_value) AS amount
      FROM raw_order_payments p JOIN b ON p.order_id = b.order_id GROUP BY 1, 2),
c AS (SELECT *, CAST(amount * 100 AS HUGEINT) AS a_c, CAST(sum(amount) OVER (PARTITION BY order_month) * 100 AS HUGEINT) AS m_c FROM g)
SELECT order_month, payment_type, orders, CAST(amount AS DECIMAL(20,2)) AS amount,
       CAST(CASE WHEN m_c = 0 OR m_c IS NULL OR a_c IS NULL THEN NULL
            ELSE sign(a_c) * sign(m_c) * ((2 * abs(a_c) * 10000 + abs(m_c)) // (2 * abs(m_c))) * 0.01 END AS DECIMAL(5,2)) AS share
FROM c
