-- Row count and last raw load time of each detail table after all loads are refreshed.
SELECT 'dwd_orders' AS table_name, count(*) FILTER (WHERE order_id IS NOT NULL) AS row_count, max(etl_time) AS last_etl_time FROM raw_orders
UNION ALL SELECT 'dwd_order_items', count(*) FILTER (WHERE order_id IS NOT NULL), max(etl_time) FROM raw_order_items
UNION ALL SELECT 'dwd_order_payments', count(*) FILTER (WHERE order_id IS NOT NULL), max(etl_time) FROM raw_order_payments
