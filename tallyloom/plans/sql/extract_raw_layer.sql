-- A row is rendered as text in order to look for the characters in all its columns at once.
WITH buying AS (SELECT replace(lower(doctype), ' ', '_') AS kind, * FROM buying_document),
rendered(table_name, content) AS (
    SELECT 'stock_ledger_entry', t::VARCHAR FROM stock_ledger_entry t
    UNION ALL SELECT 'sales_order', t::VARCHAR FROM sales_order t
    UNION ALL SELECT 'sales_order_item', t::VARCHAR FROM sales_order_item t
    UNION ALL SELECT 'sales_invoice', t::VARCHAR FROM sales_invoice t
    UNION ALL SELECT 'sales_invoice_item', t::VARCHAR FROM sales_invoice_item t
    UNION ALL SELECT 'customer', t::VARCHAR FROM customer_master t
    UNION ALL SELECT 'item', t::VARCHAR FROM (SELECT * EXCLUDE (boms) FROM item_master) t
    UNION ALL SELECT 'bom', unnest(boms)::VARCHAR FROM item_master
    UNION ALL SELECT 'item_variant_attribute', t::VARCHAR FROM item_variant_attribute t
    UNION ALL SELECT 'warehouse', t::VARCHAR FROM warehouse_master t
    UNION ALL SELECT 'work_order', t::VARCHAR FROM (SELECT * EXCLUDE (materials, job_cards) FROM work_order) t
    UNION ALL SELECT 'work_order_item', unnest(materials)::VARCHAR FROM work_order
    UNION ALL SELECT 'job_card', unnest(job_cards)::VARCHAR FROM work_order
    UNION ALL SELECT kind, t::VARCHAR FROM (SELECT * EXCLUDE (line_items) FROM buying) t
              WHERE doctype IN ('Purchase Order', 'Material Request')
    UNION ALL SELECT kind || '_item', unnest(line_items)::VARCHAR FROM buying
              WHERE doctype IN ('Purchase Order', 'Material Request')
)
SELECT written.table_name, count(rendered.table_name) AS row_count,
       count(*) FILTER (regexp_matches(content, '[\x{FEFF}\x{202F}₹€£]')) AS cleaned_rows
FROM unnest(['stock_ledger_entry', 'sales_order', 'sales_order_item', 'sales_invoice', 'sales_invoice_item', 'customer',
             'item', 'bom', 'item_variant_attribute', 'warehouse', 'work_order', 'work_order_item', 'job_card',
             'purchase_order', 'purchase_order_item', 'material_request', 'material_request_item']) written(table_name)
LEFT JOIN rendered ON rendered.table_name = written.table_name
GROUP BY ALL
