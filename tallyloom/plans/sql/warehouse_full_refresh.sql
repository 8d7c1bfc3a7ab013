-- The mart's sizes once the text that joins and filters depend on has been cleaned.
WITH dirty(kind, id, link, code, place, mark) AS (
    SELECT 'customer', name, NULL, NULL, NULL, NULL
    FROM customer_master WHERE disabled = 0 AND ifnull(is_internal_customer, 0) = 0
    UNION ALL SELECT 'item', name, NULL, item_code, NULL, is_stock_item::VARCHAR FROM item_master
    UNION ALL SELECT 'order', name, customer, NULL, NULL, status FROM sales_order WHERE docstatus = 1
    UNION ALL SELECT 'order line', name, parent, item_code, NULL, NULL FROM sales_order_item
    UNION ALL SELECT 'invoice', name, NULL, NULL, NULL, NULL FROM sales_invoice WHERE docstatus = 1
    UNION ALL SELECT 'invoice line', name, parent, item_code, NULL, NULL FROM sales_invoice_item
    UNION ALL SELECT 'entry', name, NULL, item_code, warehouse, is_cancelled FROM stock_ledger_entry
    UNION ALL SELECT 'work order', name, NULL, production_item, NULL, NULL FROM work_order WHERE docstatus = 1
    UNION ALL SELECT 'purchase line', name, NULL, unnest(line_items).item_code, NULL, status
    FROM buying_document WHERE doctype = 'Purchase Order' AND docstatus = 1
),
clean AS (
    SELECT COLUMNS(*).replace(chr(65279), '').replace(chr(8239), ' ')
               .replace('₹', 'Rs.').replace('€', 'EUR').replace('£', 'GBP')
    FROM dirty
),
codes AS (SELECT code, first(mark ORDER BY id) = '1' AS stocked FROM clean WHERE kind = 'item' GROUP BY code),
booked AS (FROM clean WHERE kind = 'order' AND link IN (SELECT id FROM clean WHERE kind = 'customer')),
item_references(table_name, code) AS (
    SELECT 'fact_sales_order_line', code FROM clean WHERE kind = 'order line' AND link IN (SELECT id FROM booked)
    UNION ALL SELECT 'fact_sales_invoice_line', code
    FROM clean WHERE kind = 'invoice line' AND link IN (SELECT id FROM clean WHERE kind = 'invoice')
    UNION ALL SELECT 'fact_stock_movement', code FROM clean WHERE kind = 'entry' AND mark <> 'Yes'
    UNION ALL SELECT 'fact_material_shortage', code
    FROM clean JOIN codes USING (code)
    WHERE kind = 'entry' AND mark <> 'Yes' AND place IS NOT NULL AND stocked
    GROUP BY code, place
    UNION ALL SELECT 'fact_work_order_readiness', code FROM clean WHERE kind = 'work order'
    UNION ALL SELECT 'fact_purchase_readiness', code
    FROM clean WHERE kind = 'purchase line' AND mark NOT IN ('Cancelled', 'Closed')
)
SELECT facts.table_name, count(r.table_name) AS row_count,
       count(r.table_name) FILTER (codes.code IS NULL) AS unmatched_item_rows
FROM unnest(['fact_sales_order_line', 'fact_sales_invoice_line', 'fact_stock_movement', 'fact_material_shortage',
             'fact_work_order_readiness', 'fact_purchase_readiness']) facts(table_name)
LEFT JOIN item_references r ON r.table_name = facts.table_name
LEFT JOIN codes ON codes.code = r.code
GROUP BY ALL
UNION ALL SELECT 'fact_sales_order_readiness', count(*), 0
FROM booked WHERE mark <> 'Draft' AND id IN (SELECT link FROM clean WHERE kind = 'order line')
UNION ALL SELECT 'fact_item_master_readiness', count(*), 0 FROM item_master
UNION ALL SELECT table_name, row_count, NULL FROM mart_sizes WHERE table_name LIKE 'dim%'
