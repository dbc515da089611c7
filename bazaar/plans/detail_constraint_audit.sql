-- Raw rows the detail layer drops or refuses.
SELECT 'raw_orders' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS "rows" FROM raw_orders
UNION ALL SELECT 'raw_order_payments', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM raw_order_payments
UNION ALL SELECT 'raw_order_payments', 'payment_type_too_long', count(*) FILTER (WHERE order_id IS NOT NULL AND length(payment_type) > 20) FROM raw_order_payments
UNION ALL SELECT 'raw_order_items', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_order_items', 'item_amount_overflow', count(*) FILTER (WHERE order_id IS NOT NULL AND price + freight_value > 99999999.99) FROM raw_order_items
