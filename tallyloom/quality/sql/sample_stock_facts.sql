SELECT e.name AS entry_id, item_name, warehouse_name, if(in_calendar, posting_date, NULL) AS full_date,
       ['OUT', 'ZERO', 'IN'][2 + sign(ifnull(actual_qty, 0))] AS movement_type,
       actual_qty, valuation_rate, stock_value_difference
FROM (SELECT * FROM live_entries ORDER BY name LIMIT 10) e
LEFT JOIN coded_items i USING (item_code)
LEFT JOIN leaf_warehouses w ON w.name = e.warehouse
