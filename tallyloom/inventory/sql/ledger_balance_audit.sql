SELECT name AS entry_id, item_code, warehouse, posting_date,
       ifnull(qty_after_transaction, 0)::DECIMAL(18, 6) AS recorded_qty,
       (lag(recorded_qty::DECIMAL(28, 6), 1, 0) OVER so_far + ifnull(actual_qty, 0))::DECIMAL(28, 6) AS expected_qty,
       (sum(ifnull(actual_qty, 0)) OVER so_far)::DECIMAL(28, 6) AS running_qty
FROM live_entries
WHERE item_code IS NOT NULL AND warehouse IS NOT NULL AND posting_date IS NOT NULL
WINDOW so_far AS (PARTITION BY item_code, warehouse
                  ORDER BY posting_date, posting_time NULLS FIRST, creation NULLS FIRST, name)
QUALIFY recorded_qty <> expected_qty
