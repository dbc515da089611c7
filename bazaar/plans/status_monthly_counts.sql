-- Rows and distinct orders per purchase month and exact status.
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, order_status,
       CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1, 2
