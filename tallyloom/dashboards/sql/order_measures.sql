SELECT company, status, sum(base_net_amount)::DECIMAL(28, 6) AS order_value, sum(qty)::DECIMAL(28, 6) AS order_qty,
       count(DISTINCT parent) AS order_count, count(*) / order_count AS items_per_order,
       avg(base_net_amount::DOUBLE / nullif(qty, 0)::DOUBLE) AS average_unit_price
FROM booked_lines
GROUP BY company, status
