-- Per payment type: payment rows against distinct orders.
SELECT payment_type, CAST(count(*) AS BIGINT) AS payment_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS overcount
FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY payment_type
