-- Per load month: rows loaded two or more calendar months after purchase, and the longest lag.
SELECT strftime(etl_time, '%Y-%m') AS load_month, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND
            (year(etl_time) * 12 + month(etl_time)) - (year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp)) >= 2) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS no_purchase_time,
       CAST(max(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(etl_time AS DATE))) AS INTEGER) AS max_lag_days
FROM raw_orders GROUP BY 1
