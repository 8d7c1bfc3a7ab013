SELECT item_key, ifnull(warehouse_key, -1) AS warehouse_key, item_code, item_name, item_group, warehouse, current_qty,
       balance <= 0 AS is_shortfall, ['Negative', 'Zero Stock', 'Available'][2 + sign(balance)] AS stock_status,
       posting_date AS last_stock_movement_date, is_sales_item = 1 AS is_sales, is_purchase_item = 1 AS is_purchase,
       brand
FROM stocked_positions p
LEFT JOIN leaf_warehouses w ON w.name = p.warehouse
