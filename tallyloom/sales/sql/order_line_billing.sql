SELECT o.name AS order_line_id, o.parent AS order_id, o.item_code, ifnull(o.qty, 0)::DECIMAL(18, 6) AS ordered_qty,
       ifnull(sum(b.qty) FILTER (NOT returned), 0)::DECIMAL(28, 6) AS billed_qty,
       ifnull(sum(abs(b.qty)) FILTER (returned), 0)::DECIMAL(28, 6) AS returned_qty,
       (ordered_qty - billed_qty)::DECIMAL(28, 6) AS open_qty,
       min(posting_date) FILTER (NOT returned) AS first_invoice_date,
       (first_invoice_date - any_value(ifnull(o.delivery_date, promised_on)))::INT AS days_late
FROM booked_lines o
LEFT JOIN billed_lines b ON b.so_detail = o.name
GROUP BY o.name, o.parent, o.item_code, o.qty
