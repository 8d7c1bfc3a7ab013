SELECT po_id, line_no, supplier, item_code, item_name, pending_qty, header_due AS po_expected_delivery_date,
       -days_left AS days_pending, days_left < -7 AS long_pending
FROM purchase_lines
WHERE late
