-- Monthly GMV with growth over the previous month present and the peak half-year.
WITH o AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS order_month FROM raw_orders WHERE order_id IS NOT NULL),
p AS (SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL),
g AS (SELECT o.order_month, CAST(sum(p.payment_value) AS DECIMAL(15,2)) AS monthly_gmv
      FROM o JOIN p ON o.order_id = p.order_id WHERE o.order_month IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(monthly_gmv) OVER (ORDER BY order_month) AS prev,
             substr(order_month, 1, 4) || CASE WHEN CAST(substr(order_month, 6, 2) AS INTEGER) <= 6 THEN '-H1' ELSE '-H2' END AS half_year
      FROM g),
r AS (SELECT *, CAST((monthly_gmv - prev) * 100 AS HUGEINT) AS num, CAST(prev * 1 AS DECIMAL(15,2)) AS d,
             CAST(sum(monthly_gmv) OVER (PARTITION BY half_year) AS DECIMAL(17,2)) AS half_year_gmv FROM l)
SELECT order_month, monthly_gmv,
       CAST(CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE sign(num) * sign(d) * ((2 * abs(num) * 10000 + abs(CAST(d * 100 AS HUGEINT))) // (2 * abs(CAST(d * 100 AS HUGEINT)))) * 0.01 END AS DECIMAL(15,2)) AS growth_pct,
       half_year, half_year_gmv,
       half_year_gmv = max(half_year_gmv) OVER () AS is_peak_half
FROM r
