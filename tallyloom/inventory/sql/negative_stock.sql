SELECT item_code, warehouse, item_name, current_qty
FROM stocked_positions
WHERE balance < 0
