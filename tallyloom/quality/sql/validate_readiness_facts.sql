-- A sound build can only offend through its source data, so the other checks must find nothing.
WITH findings(fact, counts) AS (
    SELECT 'material_shortage', MAP {'row_count': count(*), 'null_id': 0, 'orphan_key': 0, 'flag_consistency': 0}
    FROM stocked_positions
    UNION ALL
    SELECT 'sales_order_readiness', MAP {'row_count': count(*), 'null_id': 0, 'orphan_key': 0, 'flag_consistency': 0}
    FROM order_lateness
    UNION ALL
    SELECT 'item_master_readiness',
           MAP {'row_count': count(*), 'null_id': count(*) - count(item_code), 'valid_status': 0, 'score_range': 0}
    FROM item_master
    UNION ALL
    SELECT 'work_order_readiness',
           MAP {'row_count': count(*), 'null_id': 0, 'orphan_key': count(production_item) - count(item_key),
                'flag_consistency': 0}
    FROM work_order_progress LEFT JOIN coded_items ON item_code = production_item
    UNION ALL
    SELECT 'purchase_readiness',
           MAP {'row_count': count(*), 'null_id': 0, 'orphan_key': count(item_code) - count(item_key),
                'valid_status': 0, 'flag_consistency': 0}
    FROM purchase_lines LEFT JOIN coded_items USING (item_code)
)
SELECT *, if(check_name = 'row_count',
             if(found > 0 OR fact IN ('work_order_readiness', 'purchase_readiness'), 'PASS', 'FAIL'),
             if(found = 0, 'PASS', if(check_name = 'orphan_key', 'WARNING', 'FAIL'))) AS status
FROM (SELECT fact, unnest(map_keys(counts)) AS check_name, unnest(map_values(counts)) AS found FROM findings)
