-- Per order: loads, first and last load, statuses in order of first appearance.
WITH r AS (SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND order_id <> ''),
l AS (SELECT order_id, count(DISTINCT etl_time) AS versions, min(etl_time) AS first_load, max(etl_time) AS last_load
      FROM r GROUP BY order_id),
s AS (SELECT order_id, order_status, min(etl_time) AS seen FROM r WHERE order_status IS NOT NULL GROUP BY 1, 2),
p AS (SELECT order_id, list(order_status ORDER BY seen, order_status) AS status_path FROM s GROUP BY order_id)
SELECT l.order_id, l.versions, l.first_load, l.last_load,
       coalesce(p.status_path, CAST([] AS VARCHAR[])) AS status_path,
       len(coalesce(p.status_path, CAST([] AS VARCHAR[]))) > 1 AS changed
FROM l LEFT JOIN p ON l.order_id = p.order_id
