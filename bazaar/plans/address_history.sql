-- Periods in which consecutive loads show the same address of a customer or seller.
WITH a AS (
  SELECT 'customer' AS party, customer_id AS party_id, customer_city AS city, customer_state AS state, etl_time FROM raw_customers
  UNION ALL SELECT 'seller', seller_id, seller_city, seller_state, etl_time FROM raw_sellers),
n AS (SELECT party, party_id, nullif(trim(upper(city), ' '), '') AS city, nullif(trim(upper(state), ' '), '') AS state, etl_time FROM a),
o AS (
  SELECT * FROM n
  QUALIFY row_number() OVER (PARTITION BY party, party_id, etl_time ORDER BY state DESC NULLS LAST, city DESC NULLS LAST) = 1),
c AS (
  SELECT *, row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w AS moved
  FROM o WINDOW w AS (PARTITION BY party, party_id ORDER BY etl_time))
SELECT party, party_id, city, state, etl_time AS valid_from, lead(etl_time) OVER w AS valid_to, lead(etl_time) OVER w IS NULL AS is_current
FROM c WHERE moved WINDOW w AS (PARTITION BY party, party_id ORDER BY etl_time)
