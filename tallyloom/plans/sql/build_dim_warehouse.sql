SELECT warehouse_key, name AS warehouse_id, warehouse_name, parent_warehouse, company, city, state
FROM leaf_warehouses
