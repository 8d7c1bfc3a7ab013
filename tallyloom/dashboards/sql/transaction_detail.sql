WITH records(kind, record_id, document_id, record_date, customer, item_code, warehouse, qty, amount) AS (
    SELECT 'invoice', name, parent, posting_date, customer, item_code, warehouse, qty, base_net_amount FROM billed_lines
    UNION ALL
    SELECT 'order', name, parent, ordered_on, customer, item_code, warehouse, qty, base_net_amount FROM booked_lines
    UNION ALL
    SELECT 'movement', name, voucher_no, posting_date, NULL, item_code, warehouse, actual_qty, stock_value_difference
    FROM live_entries
)
SELECT kind, record_id, document_id, record_date, customer_name, item_name, warehouse_name, qty, amount
FROM records r
LEFT JOIN coded_items USING (item_code)
LEFT JOIN active_customers c ON c.name = r.customer
LEFT JOIN leaf_warehouses w ON w.name = r.warehouse
WHERE record_date BETWEEN '2025-04-01' AND '2026-03-14'
