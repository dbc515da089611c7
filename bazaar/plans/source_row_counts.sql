-- Row count of each raw table.
SELECT 'raw_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_orders
UNION ALL SELECT 'raw_order_payments', count(*) FROM raw_order_payments
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
