SELECT rank() OVER (ORDER BY l.name) AS fact_key, l.name AS item_id, l.parent AS invoice_id,
       customer_key, item_key, warehouse_key,
       if(in_calendar, strftime(posting_date, '%Y%m%d')::INT, NULL) AS invoice_date_id,
       strftime(ifnull(due_date, posting_date), '%Y%m%d')::INT AS due_date_id,
       posting_date AS invoice_date, due_date AS payment_due_date, returned AS is_return, l.company, l.territory,
       qty, base_net_amount AS net_amount, base_amount AS amount, discount_percentage,
       (qty::DECIMAL(30, 6) * rate)::DECIMAL(28, 2) AS gross_amount, rate AS unit_price,
       signed_amount AS signed_net_amount
FROM billed_lines l
LEFT JOIN coded_items i USING (item_code)
LEFT JOIN active_customers c ON c.name = l.customer
LEFT JOIN leaf_warehouses w ON w.name = l.warehouse
