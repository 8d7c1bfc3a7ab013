-- The lines of booked orders, with header fields.
SELECT l.*, o.customer, o.customer_key, o.company, o.territory, o.status, o.ordered_on, o.delivery_date AS promised_on,
       year(o.ordered_on) BETWEEN 2020 AND 2030 AS in_calendar
FROM sales_order_item l
JOIN booked_orders o ON o.name = l.parent
