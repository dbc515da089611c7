-- Monthly merchandise value: paid once, added by repeated payment rows, multiplied by the order join.
WITH r AS (
  SELECT *, (order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
          + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT
          + (order_estimated_delivery_date IS NOT NULL)::INT AS filled
  FROM raw_orders WHERE order_id IS NOT NULL AND order_id <> ''),
v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY etl_time DESC, filled DESC,
             order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY order_id) AS versions
    FROM r) WHERE rn = 1),
o AS (SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS order_month FROM raw_orders
      WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
m AS (SELECT DISTINCT * FROM o),
p AS (SELECT * EXCLUDE (etl_time) FROM raw_order_payments),
reported AS (SELECT order_month, sum(coalesce(payment_value, 0)) AS gmv FROM o JOIN p USING (order_id) GROUP BY 1),
every AS (SELECT order_month, sum(coalesce(payment_value, 0)) AS gmv FROM m JOIN p USING (order_id) GROUP BY 1),
once AS (
  SELECT order_month, sum(coalesce(payment_value, 0)) AS gmv,
         coalesce(sum(payment_value) FILTER (WHERE order_id IN (SELECT order_id FROM v WHERE order_status = 'canceled')), 0) AS canceled
  FROM m JOIN (SELECT DISTINCT * FROM p) USING (order_id) GROUP BY 1)
SELECT order_month, CAST(reported.gmv AS DECIMAL(15,2)) AS reported_gmv, CAST(once.gmv AS DECIMAL(15,2)) AS once_gmv,
       CAST(every.gmv - once.gmv AS DECIMAL(15,2)) AS repeat_gmv, CAST(reported.gmv - every.gmv AS DECIMAL(15,2)) AS fanout_gmv,
       CAST(canceled AS DECIMAL(15,2)) AS canceled_gmv
FROM reported JOIN every USING (order_month) JOIN once USING (order_month)
