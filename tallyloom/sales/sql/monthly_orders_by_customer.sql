SELECT customer_name, monthname(ordered_on) AS month_name,
       sum(qty)::DECIMAL(28, 6) AS total_qty, sum(base_net_amount)::DECIMAL(28, 6) AS total_value
FROM booked_lines
JOIN active_customers USING (customer_key)
WHERE in_calendar
GROUP BY ALL
