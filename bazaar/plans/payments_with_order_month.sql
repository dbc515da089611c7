-- Every pair of order row and payment row with equal order_id.
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_value, o.order_status,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month
FROM raw_order_payments p JOIN raw_orders o ON p.order_id = o.order_id
WHERE p.order_id IS NOT NULL
