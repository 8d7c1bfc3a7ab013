SELECT item_key, item_code, has_item_group, has_brand, has_weight, has_stock_uom, has_purchase_uom,
       sold AS is_sales_item, stocked AS is_stock_item, bought AS is_purchase_item,
       ordered AS has_recent_sales_activity, has_bom AS has_active_bom,
       if(has_bom, 'Has BOM', if(stocked, 'No BOM', 'N/A')) AS bom_status,
       COLUMNS('_score$'), if(incomplete, 'INCOMPLETE', 'COMPLETE') AS readiness_status
FROM item_scores
