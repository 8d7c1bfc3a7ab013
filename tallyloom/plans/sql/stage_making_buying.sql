WITH buying AS (SELECT *, docstatus = 1 AS kept FROM buying_document),
candidates(table_name, kept, qty) AS (
    SELECT 'stg_bom', b.docstatus = 1 AND b.is_active IN ('Yes', '1', 'true'), b.quantity
    FROM (SELECT unnest(boms) AS b FROM item_master)
    UNION ALL SELECT 'stg_work_order', docstatus = 1, qty FROM work_order
    UNION ALL SELECT 'stg_work_order_item', docstatus = 1, unnest(materials).required_qty FROM work_order
    UNION ALL SELECT 'stg_job_card', unnest(job_cards).docstatus IN (0, 1), NULL FROM work_order
    UNION ALL SELECT 'stg_purchase_order', kept, NULL FROM buying WHERE doctype = 'Purchase Order'
    UNION ALL SELECT 'stg_purchase_order_item', kept, unnest(line_items).qty
              FROM buying WHERE doctype = 'Purchase Order'
    UNION ALL SELECT 'stg_material_request', kept, NULL FROM buying WHERE doctype = 'Material Request'
    UNION ALL SELECT 'stg_material_request_item', kept, unnest(line_items).qty FROM buying
              WHERE doctype = 'Material Request'
)
SELECT written.table_name, count(candidates.table_name) AS raw_rows, count(*) FILTER (kept) AS staged_rows,
       (sum(qty) FILTER (kept))::DECIMAL(28, 6) AS qty_total
FROM unnest(['stg_bom', 'stg_work_order', 'stg_work_order_item', 'stg_job_card', 'stg_purchase_order',
             'stg_purchase_order_item', 'stg_material_request', 'stg_material_request_item']) written(table_name)
LEFT JOIN candidates ON candidates.table_name = written.table_name
GROUP BY ALL
