SELECT name AS order_id, customer_name, delivery_date AS expected_delivery_date, qty_ordered
FROM order_lateness
WHERE days_left BETWEEN 1 AND 7 AND status <> 'Closed'
