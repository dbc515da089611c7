-- Rows, late rows and delivered rows per purchase-month partition of the detail orders.
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, count(*) AS "rows",
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1
