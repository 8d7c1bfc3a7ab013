WITH placed AS (
    SELECT item_code, warehouse FROM sales_invoice_item
    UNION ALL SELECT item_code, warehouse FROM sales_order_item
    UNION ALL SELECT item_code, warehouse FROM stock_ledger_entry
),
mentions(master, reference, is_master) AS (
    SELECT 'customer', customer, false FROM sales_invoice
    UNION ALL SELECT 'customer', customer, false FROM sales_order
    UNION ALL SELECT 'item', item_code, false FROM placed
    UNION ALL SELECT 'warehouse', warehouse, false FROM placed
    UNION ALL SELECT 'customer', name, true FROM customer_master
    UNION ALL SELECT 'item', item_code, true FROM item_master
    UNION ALL SELECT 'warehouse', name, true FROM warehouse_master
),
spelt AS (
    SELECT master, reference, count(*) AS row_count, bool_or(is_master) AS known,
           lower(trim(replace(reference, chr(65279), ''), e' \t\r\n' || chr(160) || chr(8239))) AS spelling
    FROM mentions
    WHERE reference IS NOT NULL
    GROUP BY master, reference
)
SELECT master, reference, row_count,
       (SELECT min(k.reference) FROM spelt k
        WHERE k.known AND k.master = u.master AND k.spelling = u.spelling HAVING count(*) = 1) AS suggestion
FROM spelt u
WHERE NOT known
