SELECT table_name, raw_rows, staged_rows, qty_total::DECIMAL(28, 6) AS qty_total
FROM (
    SELECT 'stg_stock_ledger', (SELECT count(*) FROM stock_ledger_entry), count(*), sum(actual_qty) FROM live_entries
    UNION ALL SELECT 'stg_sales_order', (SELECT count(*) FROM sales_order), count(*), sum(total_qty) FROM booked_orders
    UNION ALL SELECT 'stg_sales_order_item', (SELECT count(*) FROM sales_order_item), count(*), sum(qty)
              FROM booked_lines
    UNION ALL SELECT 'stg_sales_invoice', count(*), count(*) FILTER (docstatus = 1),
                     sum(total_qty) FILTER (docstatus = 1)
              FROM sales_invoice
    UNION ALL SELECT 'stg_sales_invoice_item', (SELECT count(*) FROM sales_invoice_item), count(*), sum(qty)
              FROM billed_lines
    UNION ALL SELECT 'stg_customer', (SELECT count(*) FROM customer_master), count(*), NULL FROM active_customers
    UNION ALL SELECT 'stg_item', count(*), count(*), NULL FROM item_master
    UNION ALL SELECT 'stg_item_variant_attribute', count(*), count(*), NULL FROM item_variant_attribute
    UNION ALL SELECT 'stg_warehouse', count(*), count(*) FILTER (is_group = 0), NULL FROM warehouse_master
) staged(table_name, raw_rows, staged_rows, qty_total)
