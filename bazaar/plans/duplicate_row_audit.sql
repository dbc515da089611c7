-- Repeated rows per raw table, with and without the load stamp.
WITH c AS (
  SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etl_time) FROM raw_orders)) AS dc
  UNION ALL
  SELECT 'raw_order_payments', (SELECT count(*) FROM raw_order_payments),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)),
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etl_time) FROM raw_order_payments))
  UNION ALL
  SELECT 'raw_order_items', (SELECT count(*) FROM raw_order_items),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)),
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etl_time) FROM raw_order_items)))
SELECT table_name, CAST(r AS BIGINT) AS "rows", CAST(d AS BIGINT) AS distinct_rows, CAST(dc AS BIGINT) AS distinct_content,
       CAST(r - d AS BIGINT) AS exact_repeats, CAST(d - dc AS BIGINT) AS rerun_repeats
FROM c
