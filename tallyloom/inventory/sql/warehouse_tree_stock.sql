WITH RECURSIVE below(head, member) AS (
    SELECT name, name FROM warehouse_master
    UNION
    SELECT head, name FROM below JOIN warehouse_master ON parent_warehouse = member
)
SELECT head AS warehouse_id, count(DISTINCT member) AS subtree_size, count(item_code) AS positions,
       ifnull(sum(qty_after_transaction), 0)::DECIMAL(28, 6) AS stock_qty,
       ifnull(sum(p.stock_value), 0)::DECIMAL(28, 6) AS stock_value
FROM below
LEFT JOIN calendar_positions p ON warehouse = member
GROUP BY head
