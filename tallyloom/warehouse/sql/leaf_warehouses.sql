-- Warehouses that are no group, numbered by id.
SELECT *, rank() OVER (ORDER BY name) AS warehouse_key
FROM warehouse_master
WHERE is_group = 0
