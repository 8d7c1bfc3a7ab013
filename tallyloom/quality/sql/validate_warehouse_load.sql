WITH sizes(entity, raw_rows, staged_rows) AS (
    SELECT 'Sales Invoices', count(*), count(*) FILTER (docstatus = 1) FROM sales_invoice
    UNION ALL SELECT 'Sales Orders', count(*), (SELECT count(*) FROM booked_orders) FROM sales_order
    UNION ALL SELECT 'Customers', count(*), (SELECT count(*) FROM active_customers) FROM customer_master
    UNION ALL SELECT 'Items', count(*), count(*) FROM item_master
    UNION ALL SELECT 'Warehouses', count(*), (SELECT count(*) FROM leaf_warehouses) FROM warehouse_master
    UNION ALL SELECT 'Stock Ledger', count(*), (SELECT count(*) FROM live_entries) FROM stock_ledger_entry
),
used(entity, members) AS (
    SELECT 'Customers', count(*) FROM active_customers WHERE name IN (SELECT customer FROM billed_lines)
    UNION ALL SELECT 'Items', count(*) FROM coded_items WHERE item_code IN (SELECT item_code FROM billed_lines)
    UNION ALL SELECT 'Warehouses', count(*) FROM leaf_warehouses WHERE name IN (SELECT warehouse FROM billed_lines)
)
SELECT 'FK Integrity' AS section, entity, members AS row_count, staged_rows AS dim_count,
       if(members > staged_rows, 'FAIL', 'PASS') AS status
FROM used JOIN sizes USING (entity)
UNION ALL SELECT 'Submitted Check', entity, staged_rows, NULL, if(staged_rows = 0, 'FAIL', 'PASS')
          FROM sizes WHERE entity LIKE 'Sales%'
UNION ALL SELECT 'Raw Layer', entity, raw_rows, NULL, NULL FROM sizes
UNION ALL SELECT 'Staging', entity, staged_rows, NULL, NULL FROM sizes
UNION ALL SELECT 'Mart', replace(entity, 'Ledger', 'Movements'), staged_rows, NULL, NULL
          FROM sizes WHERE entity NOT LIKE 'Sales%'
UNION ALL SELECT 'Mart', 'Sales Order Lines', count(*), NULL, NULL FROM booked_lines
UNION ALL SELECT 'Mart', 'Sales Invoice Lines', count(*), NULL, NULL FROM billed_lines
