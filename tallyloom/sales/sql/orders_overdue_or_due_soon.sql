SELECT name AS order_id, if(days_left < 0, 'Overdue', 'Due This Week') AS worklist, customer_name,
       delivery_date AS expected_delivery_date, greatest(-days_left, 0) AS days_past_due,
       base_grand_total AS grand_total, qty_ordered
FROM order_lateness
WHERE days_left < 0 OR days_left BETWEEN 1 AND 7 AND status <> 'Closed'
