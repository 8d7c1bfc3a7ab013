SELECT l.name AS item_id, parent AS invoice_id, customer_name, i.item_name, warehouse_name,
       if(in_calendar, posting_date, NULL) AS full_date, qty, base_net_amount AS net_amount, returned AS is_return
FROM (SELECT * FROM billed_lines ORDER BY name LIMIT 10) l
LEFT JOIN coded_items i USING (item_code)
LEFT JOIN active_customers c ON c.name = l.customer
LEFT JOIN leaf_warehouses w ON w.name = l.warehouse
