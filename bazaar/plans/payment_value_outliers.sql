-- Payment rows more than four population standard deviations from their type's mean.
WITH p AS (SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_type IS NOT NULL),
s AS (SELECT payment_type, avg(CAST(payment_value AS DOUBLE)) AS mean, stddev_pop(CAST(payment_value AS DOUBLE)) AS sd
      FROM p GROUP BY payment_type)
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_value,
       (CAST(p.payment_value AS DOUBLE) - s.mean) / s.sd AS z
FROM p JOIN s ON p.payment_type = s.payment_type
WHERE s.sd > 0 AND abs((CAST(p.payment_value AS DOUBLE) - s.mean) / s.sd) > 4
