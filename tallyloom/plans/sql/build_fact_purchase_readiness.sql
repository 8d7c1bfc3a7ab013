SELECT po_id, line_no, ifnull(item_key, -1) AS item_key, ifnull(warehouse_key, -1) AS warehouse_key,
       supplier, item_code, warehouse, qty AS ordered_qty, received AS received_qty, pending_qty,
       if(received = 0, 'Not Received', if(short, 'Partially Received', if(covered, 'Fully Received', 'Unknown')))
           AS receipt_status,
       late AS is_overdue, if(late, -days_left, 0) AS days_pending,
       if(short AND NOT late, days_left, 0) AS days_until_due,
       if(on_track, if(covered, 'RECEIVED', if(received = 0, 'PENDING_RECEIPT', 'PARTIALLY_RECEIVED')),
          if(late, 'OVERDUE', 'UNKNOWN')) AS fulfillment_status
FROM purchase_lines l
LEFT JOIN coded_items i USING (item_code)
LEFT JOIN leaf_warehouses w ON w.name = l.warehouse
