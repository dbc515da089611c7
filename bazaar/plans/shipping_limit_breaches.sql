-- Per seller and purchase month: item rows handed over after the shipping limit.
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
             order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM r) WHERE rn = 1),
x AS (SELECT i.seller_id, strftime(v.order_purchase_timestamp, '%Y-%m') AS order_month,
             i.shipping_limit_date IS NOT NULL AND v.order_delivered_carrier_date IS NOT NULL AS checked,
             v.order_delivered_carrier_date > i.shipping_limit_date AS breached,
             epoch(v.order_delivered_carrier_date) - epoch(i.shipping_limit_date) AS over
      FROM raw_order_items i JOIN v ON i.order_id = v.order_id WHERE i.seller_id IS NOT NULL)
SELECT seller_id, order_month, count(*) FILTER (WHERE checked) AS checked, count(*) FILTER (WHERE breached) AS breached,
       CAST(max(floor(over / 3600)) FILTER (WHERE breached) AS BIGINT) AS max_hours_over
FROM x GROUP BY 1, 2
