-- Detail orders: raw rows with a key, plus delivery days and the late flag.
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS deliver_days,
       CAST(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS TINYINT) AS is_late
FROM raw_orders
WHERE order_id IS NOT NULL
