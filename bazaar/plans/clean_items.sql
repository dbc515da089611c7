-- Detail items: raw rows with a key, plus price + freight.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(price + freight_value AS DECIMAL(10,2)) AS item_amount
FROM raw_order_items
WHERE order_id IS NOT NULL
