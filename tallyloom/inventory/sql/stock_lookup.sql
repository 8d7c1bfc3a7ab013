SELECT name AS entry_id, posting_date, qty_after_transaction AS current_qty
FROM calendar_positions
WHERE item_code = 'PKG-POLYBAG' AND warehouse = 'Arvenpur Stores - VW'
