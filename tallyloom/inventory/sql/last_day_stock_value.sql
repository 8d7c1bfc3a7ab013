SELECT w.name AS warehouse_id, posting_date, count(*) AS entry_count, sum(stock_value)::DECIMAL(28, 6) AS stock_value
FROM (SELECT * FROM live_entries WHERE in_calendar QUALIFY rank() OVER (ORDER BY posting_date DESC) = 1) e
LEFT JOIN leaf_warehouses w ON w.name = e.warehouse
GROUP BY ALL
