WITH sides AS (
    SELECT item_code, qty_after_transaction AS on_hand FROM latest_entries
    UNION ALL BY NAME SELECT item_code, greatest(pending_qty, 0) AS on_order FROM purchase_lines
    UNION ALL BY NAME SELECT item_code, qty AS sales_demand
                      FROM sales_order_item l JOIN sales_order o ON o.name = l.parent
                      WHERE docstatus = 1 AND status IN ('To Deliver', 'To Deliver and Bill')
    UNION ALL BY NAME SELECT item_code, qty AS production_demand FROM open_materials
)
SELECT *, (on_hand + on_order - sales_demand - production_demand)::DECIMAL(28, 6) AS projected_qty
FROM (SELECT item_code, coalesce(sum(COLUMNS('^(on_.*|.*_demand)$')), 0)::DECIMAL(28, 6) AS '\1' FROM sides
      GROUP BY item_code)
WHERE item_code IS NOT NULL AND projected_qty < 0
