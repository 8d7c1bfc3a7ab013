SELECT name AS entry_id, item_code, warehouse, posting_date, qty_after_transaction
FROM live_entries
WHERE in_calendar AND item_code IN (SELECT item_code FROM item_master)
  AND warehouse IN (SELECT name FROM leaf_warehouses)
QUALIFY rank() OVER (PARTITION BY item_code, warehouse ORDER BY posting_date DESC) = 1
