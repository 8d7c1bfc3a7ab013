SELECT 'Overdue Purchase Orders' AS report, count(po_id) AS po_lines_overdue,
       count(DISTINCT po_id) AS distinct_pos_overdue,
       sum(pending_qty)::DECIMAL(28, 6) AS total_pending_qty,
       ((20 * sum(-days_left)::BIGINT + po_lines_overdue)
           // (2 * po_lines_overdue) * 0.1)::DECIMAL(28, 1) AS avg_days_pending,
       max(-days_left) AS max_days_pending
FROM purchase_lines
WHERE late
