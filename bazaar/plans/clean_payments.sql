-- Detail payments: raw rows with a key, plus the installment flag.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       CAST(CASE WHEN payment_installments > 1 THEN 1 ELSE 0 END AS TINYINT) AS is_installment
FROM raw_order_payments
WHERE order_id IS NOT NULL
