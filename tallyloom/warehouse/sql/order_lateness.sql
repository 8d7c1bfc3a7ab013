-- Booked orders that have lines, with the days left until their promised date; 0 without one.
SELECT o.*, s.qty_ordered, s.line_count, ifnull(o.delivery_date - DATE '2026-03-14', 0)::INT AS days_left
FROM booked_orders o
JOIN (SELECT parent, sum(qty)::DECIMAL(28, 6) AS qty_ordered, count(*) AS line_count FROM sales_order_item
      GROUP BY ALL) s
  ON s.parent = o.name
WHERE o.status <> 'Draft'
