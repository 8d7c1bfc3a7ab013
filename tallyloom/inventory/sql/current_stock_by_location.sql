SELECT item_code, warehouse, item_name, warehouse_name, qty_after_transaction AS current_qty,
       posting_date = (SELECT max(posting_date) FROM live_entries WHERE in_calendar) AS moved_on_last_day
FROM calendar_positions p
JOIN coded_items USING (item_code)
JOIN leaf_warehouses w ON w.name = p.warehouse
