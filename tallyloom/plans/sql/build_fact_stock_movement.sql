SELECT rank() OVER (ORDER BY e.name) AS fact_key, e.name AS entry_id, item_key, warehouse_key,
       if(in_calendar, strftime(posting_date, '%Y%m%d')::INT, NULL) AS date_id, posting_date AS transaction_date,
       voucher_type, voucher_no, e.company, project, batch_no, fiscal_year,
       actual_qty, qty_after_transaction, COLUMNS('_rate$'), COLUMNS('^stock_value'),
       ['OUT', 'ZERO', 'IN'][2 + sign(ifnull(actual_qty, 0))] AS movement_type
FROM live_entries e
LEFT JOIN coded_items i USING (item_code)
LEFT JOIN leaf_warehouses w ON w.name = e.warehouse
