-- Sellers by revenue with cumulative share and the first 80 percent marked.
WITH s AS (SELECT seller_id, CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM raw_order_items
           WHERE order_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY seller_id),
o AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS position,
             sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST, seller_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total FROM s),
c AS (SELECT *, CAST(cum * 100 AS HUGEINT) AS cum_c, CAST(total * 100 AS HUGEINT) AS tot_c FROM o)
SELECT seller_id, revenue, position,
       CAST(((2 * cum_c * 1000000 + tot_c) // (2 * tot_c)) * 0.0001 AS DECIMAL(9,4)) AS cumulative_share,
       (cum - coalesce(revenue, 0)) * 100 < total * 80 AS in_head
FROM c
