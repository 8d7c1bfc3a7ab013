-- The latest balances of stock items; balance reads null as 0.
SELECT i.*, e.warehouse, e.posting_date, e.qty_after_transaction AS current_qty, ifnull(current_qty, 0) AS balance
FROM latest_entries e
JOIN coded_items i ON i.item_code = e.item_code AND i.is_stock_item = 1
