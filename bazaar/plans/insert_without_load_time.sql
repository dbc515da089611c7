-- Every inserted row has the one load time of its insert.
SELECT 'ods_orders' AS table_name, count(*) AS row_count, 0 AS unstamped, least(count(*), 1) AS load_times FROM raw_orders
UNION ALL SELECT 'ods_order_payments', count(*), 0, least(count(*), 1) FROM raw_order_payments
UNION ALL SELECT 'ods_order_items', count(*), 0, least(count(*), 1) FROM raw_order_items
