SELECT count(*) FILTER (late) AS po_lines_overdue, count(DISTINCT po_id) FILTER (late) AS distinct_pos_overdue,
       (sum(pending_qty) FILTER (late))::DECIMAL(28, 6) AS total_pending_qty,
       ((20 * (sum(-days_left) FILTER (late))::BIGINT + po_lines_overdue)
           // (2 * po_lines_overdue) * 0.1)::DECIMAL(28, 1)
           AS avg_days_pending,
       max(-days_left) FILTER (late) AS max_days_pending,
       count(*) FILTER (on_track AND received <> 0 AND covered) AS fully_received,
       count(*) FILTER (on_track AND received <> 0 AND short) AS partially_received,
       count(*) FILTER (on_track AND received = 0) AS not_received,
       ((2000 * nullif(fully_received, 0) + count(*) FILTER (on_track)) // (2 * count(*) FILTER (on_track)) * 0.1)
           ::DECIMAL(4, 1) AS pct_fulfilled
FROM purchase_lines
