SELECT name AS order_id, customer_name, delivery_date AS expected_delivery_date, -days_left AS days_past_due,
       base_grand_total AS grand_total
FROM order_lateness
WHERE days_left < 0
