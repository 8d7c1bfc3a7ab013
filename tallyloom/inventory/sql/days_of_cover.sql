SELECT item_code, warehouse, last(qty_after_transaction ORDER BY posting_date, name) AS current_qty,
       (-ifnull(sum(actual_qty) FILTER (actual_qty < 0 AND DATE '2026-03-14' - posting_date < 90), 0))::DECIMAL(28, 6)
           AS issued_qty,
       max(posting_date) FILTER (actual_qty < 0) AS last_issue_date,
       current_qty::DOUBLE * 90 / nullif(issued_qty, 0) AS days_of_cover
FROM live_entries
WHERE item_code IS NOT NULL AND warehouse IS NOT NULL AND posting_date <= DATE '2026-03-14'
GROUP BY item_code, warehouse
HAVING current_qty > 0
