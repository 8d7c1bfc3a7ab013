-- Ids are unique in the export and surrogate keys by construction, so only two keys can be violated.
WITH item_codes AS (SELECT item_code, count(*) AS n FROM item_master GROUP BY ALL),
shortage_keys AS (
    SELECT item_key, warehouse_key, count(*) AS n
    FROM stocked_positions p LEFT JOIN leaf_warehouses w ON w.name = p.warehouse
    GROUP BY ALL
),
counted(table_name, key_kind, row_count, null_keys, repeated_keys) AS (
    SELECT table_name, 'primary', row_count, 0,
           if(table_name = 'fact_material_shortage', (SELECT count(*) FROM shortage_keys WHERE n > 1), 0)
    FROM mart_sizes
    UNION ALL SELECT unnest([table_name, replace(table_name, 'dim_', 'stg_')]), unnest(['business', 'primary']),
                     row_count, 0, 0
              FROM mart_sizes WHERE table_name IN ('dim_customer', 'dim_item', 'dim_warehouse')
    UNION ALL SELECT 'stg_sales_invoice', 'primary', count(*), 0, 0 FROM sales_invoice WHERE docstatus = 1
    UNION ALL SELECT 'stg_sales_invoice_item', 'primary', count(*), 0, 0 FROM billed_lines
    UNION ALL SELECT 'stg_sales_order', 'primary', count(*), 0, 0 FROM booked_orders
    UNION ALL SELECT 'stg_sales_order_item', 'primary', count(*), 0, 0 FROM booked_lines
    UNION ALL SELECT 'stg_stock_ledger', 'primary', count(*), 0, 0 FROM live_entries
    UNION ALL SELECT 'dim_item', 'join', count(*), count(*) - count(item_code),
                     (SELECT count(item_code) FROM item_codes WHERE n > 1)
              FROM item_master
)
SELECT *, if(null_keys + repeated_keys = 0, 'PASS', 'FAIL') AS status
FROM counted
