-- Row counts of the six tables one warehouse run writes.
WITH o AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS m FROM raw_orders WHERE order_id IS NOT NULL),
p AS (SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL)
SELECT 'dwd_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM o
UNION ALL SELECT 'dwd_order_items', count(*) FROM raw_order_items WHERE order_id IS NOT NULL
UNION ALL SELECT 'dwd_order_payments', count(*) FROM p
UNION ALL SELECT 'dws_payment_summary', count(DISTINCT coalesce(payment_type, chr(0) || 'null')) FROM p
UNION ALL SELECT 'dws_order_monthly', count(DISTINCT o.m) FROM o JOIN p ON o.order_id = p.order_id
UNION ALL SELECT 'dws_delivery_summary', count(DISTINCT coalesce(m, 'null')) FROM o
