-- Per purchase month: mean hours in approval, hand-off and transit.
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
x AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
             (order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
              AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL) AS complete,
             epoch(order_approved_at) - epoch(order_purchase_timestamp) AS a,
             epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS h,
             epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date) AS t FROM v),
g AS (SELECT order_month, count(*) FILTER (WHERE complete) AS complete,
             CAST(sum(a) AS HUGEINT) AS sa, count(a) AS ka, CAST(sum(h) AS HUGEINT) AS sh, count(h) AS kh,
             CAST(sum(t) AS HUGEINT) AS st, count(t) AS kt
      FROM x GROUP BY order_month)
SELECT order_month, complete,
       CAST(sign(sa) * ((200 * abs(sa) + 3600 * ka) // nullif(2 * 3600 * ka, 0)) * 0.01 AS DECIMAL(12,2)) AS approve_hours,
       CAST(sign(sh) * ((200 * abs(sh) + 3600 * kh) // nullif(2 * 3600 * kh, 0)) * 0.01 AS DECIMAL(12,2)) AS handoff_hours,
       CAST(sign(st) * ((200 * abs(st) + 3600 * kt) // nullif(2 * 3600 * kt, 0)) * 0.01 AS DECIMAL(12,2)) AS transit_hours
FROM g
