-- The number of rows in each mart table.
SELECT 'dim_date' AS table_name, DATE '2031-01-01' - DATE '2020-01-01' AS row_count
UNION ALL SELECT 'dim_customer', count(*) FROM active_customers
UNION ALL SELECT 'dim_item', count(*) FROM item_master
UNION ALL SELECT 'dim_item_attribute', count(*) FROM item_variant_attribute
UNION ALL SELECT 'dim_warehouse', count(*) FROM leaf_warehouses
UNION ALL SELECT 'fact_sales_order_line', count(*) FROM booked_lines
UNION ALL SELECT 'fact_sales_invoice_line', count(*) FROM billed_lines
UNION ALL SELECT 'fact_stock_movement', count(*) FROM live_entries
UNION ALL SELECT 'fact_material_shortage', count(*) FROM stocked_positions
UNION ALL SELECT 'fact_sales_order_readiness', count(*) FROM order_lateness
UNION ALL SELECT 'fact_item_master_readiness', count(*) FROM item_master
UNION ALL SELECT 'fact_work_order_readiness', count(*) FROM work_order_progress
UNION ALL SELECT 'fact_purchase_readiness', count(*) FROM purchase_lines
