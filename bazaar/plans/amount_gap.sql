-- Per order in items or payments: listed total, paid total, gap and class.
WITH i AS (SELECT order_id, CASE WHEN count(*) = count(price + freight_value) THEN sum(price + freight_value) END AS item_total
           FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, CASE WHEN count(*) = count(payment_value) THEN sum(payment_value) END AS paid_total
      FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(i.order_id, p.order_id) AS order_id,
       CAST(i.item_total AS DECIMAL(20,2)) AS item_total,
       CAST(p.paid_total AS DECIMAL(20,2)) AS paid_total,
       CAST(p.paid_total - i.item_total AS DECIMAL(21,2)) AS gap,
       CASE WHEN p.order_id IS NULL THEN 'items_only'
            WHEN i.order_id IS NULL THEN 'payments_only'
            WHEN i.item_total IS NULL OR p.paid_total IS NULL THEN 'unknown'
            WHEN p.paid_total = i.item_total THEN 'match'
            ELSE 'mismatch' END AS status
FROM i FULL JOIN p ON i.order_id = p.order_id
