-- The lines of submitted purchase orders that are still running, with their receipts and lateness.
SELECT po_id, line_no::INT AS line_no, supplier, header_due, l.item_code, l.item_name, l.warehouse, l.qty,
       ifnull(l.received_qty, 0)::DECIMAL(18, 6) AS received,
       (ifnull(l.qty, 0)::DECIMAL(28, 6) - received)::DECIMAL(28, 6) AS pending_qty,
       (ifnull(l.schedule_date, header_due) - DATE '2026-03-14')::INT AS days_left,
       ifnull(received < l.qty, false) AS short,
       ifnull(received >= l.qty, false) AS covered,
       ifnull(short AND days_left < 0, false) AS late,
       NOT late AND (covered OR received = 0 OR short AND received > 0) AS on_track
FROM (SELECT name AS po_id, supplier, schedule_date AS header_due,
             unnest(line_items) AS l, generate_subscripts(line_items, 1) AS line_no
      FROM buying_document
      WHERE doctype = 'Purchase Order' AND docstatus = 1 AND status <> 'Cancelled' AND status <> 'Closed')
