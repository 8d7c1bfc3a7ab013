-- Enabled external customers, numbered by id.
SELECT *, rank() OVER (ORDER BY name) AS customer_key
FROM customer_master
WHERE disabled = 0 AND ifnull(is_internal_customer, 0) = 0
