SELECT rank() OVER (ORDER BY l.name) AS fact_key, l.name AS item_id, l.parent AS order_id,
       customer_key, item_key, warehouse_key,
       if(in_calendar, strftime(ordered_on, '%Y%m%d')::INT, NULL) AS order_date_id,
       strftime(ifnull(promised_on, ordered_on), '%Y%m%d')::INT AS delivery_date_id,
       ordered_on AS order_date, promised_on AS expected_delivery_date, status, l.company, territory,
       qty, base_net_amount AS net_amount, base_amount AS amount, discount_percentage,
       (qty::DECIMAL(30, 6) * rate)::DECIMAL(28, 2) AS gross_amount, rate AS unit_price
FROM booked_lines l
LEFT JOIN coded_items i USING (item_code)
LEFT JOIN leaf_warehouses w ON w.name = l.warehouse
