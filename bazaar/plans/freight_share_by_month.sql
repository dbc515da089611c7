-- Per purchase month: freight share of price plus freight over item rows with freight.
WITH b AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id),
g AS (SELECT strftime(b.t, '%Y-%m') AS order_month, count(*) AS item_rows, sum(price) AS price_total,
             sum(freight_value) AS freight_total, count(*) FILTER (WHERE freight_value = 0) AS free_rows
      FROM raw_order_items i JOIN b ON i.order_id = b.order_id WHERE freight_value IS NOT NULL GROUP BY 1),
c AS (SELECT *, CAST(freight_total * 100 AS HUGEINT) AS f_c, CAST((price_total + freight_total) * 100 AS HUGEINT) AS d_c FROM g)
SELECT order_month, item_rows, CAST(price_total AS DECIMAL(20,2)) AS price_total,
       CAST(freight_total AS DECIMAL(20,2)) AS freight_total, free_rows,
       CAST(CASE WHEN d_c = 0 OR d_c IS NULL OR f_c IS NULL THEN NULL
            ELSE sign(f_c) * sign(d_c) * ((2 * abs(f_c) * 10000 + abs(d_c)) // (2 * abs(d_c))) * 0.01 END AS DECIMAL(5,2)) AS freight_share
FROM c
