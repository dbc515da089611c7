-- One row per distinct payment content with its first load time and copy count.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       min(etl_time) AS first_etl_time, count(*) AS copies
FROM raw_order_payments GROUP BY ALL
