SELECT ['warehouse', 'item_group', 'total'][grouping(warehouse, item_group)] AS breakdown,
       ifnull(warehouse, item_group) AS member, count(*) AS positions,
       ifnull(sum(qty_after_transaction), 0)::DECIMAL(28, 6) AS stock_qty,
       ifnull(sum(p.stock_value), 0)::DECIMAL(28, 6) AS stock_value
FROM calendar_positions p
JOIN coded_items USING (item_code)
JOIN leaf_warehouses w ON w.name = p.warehouse
GROUP BY GROUPING SETS ((), warehouse, item_group)
