-- One wide row per current order: delivery measures, item and payment totals.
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
i AS (SELECT order_id, count(*) AS item_rows, sum(price + freight_value) AS item_total
      FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payment_rows, sum(payment_value) AS paid_total,
             list_sort(list(DISTINCT payment_type) FILTER (WHERE payment_type IS NOT NULL)) AS payment_types
      FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT v.order_id, customer_id, order_status, strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       CAST(date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS deliver_days,
       CAST(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS TINYINT) AS is_late,
       coalesce(item_rows, 0) AS item_rows, CAST(item_total AS DECIMAL(20,2)) AS item_total,
       coalesce(payment_rows, 0) AS payment_rows, CAST(paid_total AS DECIMAL(20,2)) AS paid_total,
       coalesce(payment_types, CAST([] AS VARCHAR[])) AS payment_types
FROM v LEFT JOIN i ON v.order_id = i.order_id LEFT JOIN p ON v.order_id = p.order_id
