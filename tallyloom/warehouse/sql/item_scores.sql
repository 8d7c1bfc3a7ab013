-- Every item with its completeness flags, scores and verdict.
SELECT name, item_key, item_code, item_name,
       ifnull(length(item_group), 0) > 0 AS has_item_group,
       ifnull(length(brand), 0) > 0 AS has_brand,
       ifnull(weight_per_unit, 0) > 0 AS has_weight,
       ifnull(length(stock_uom), 0) > 0 AS has_stock_uom,
       ifnull(length(purchase_uom), 0) > 0 AS has_purchase_uom,
       ifnull(is_sales_item, 0) = 1 AS sold,
       ifnull(is_stock_item, 0) = 1 AS stocked,
       ifnull(is_purchase_item, 0) = 1 AS bought,
       ifnull(ordered_flag, false) AS ordered,
       ifnull(len([b FOR b IN boms IF b.docstatus = 1 AND b.is_active IN ('Yes', '1', 'true')
                                      AND b.is_default IN ('Yes', '1', 'true')]), 0) > 0 AS has_bom,
       (sold::INT * 25 * (has_item_group::INT + has_brand::INT + has_stock_uom::INT + stocked::INT))::DECIMAL(4, 1)
           AS sales_readiness_score,
       [0, 33.3, 66.7, 100][1 + stocked::INT * (has_stock_uom::INT + has_weight::INT + has_bom::INT)]::DECIMAL(4, 1)
           AS stock_readiness_score,
       (100 * (bought AND has_purchase_uom)::INT)::DECIMAL(4, 1) AS purchase_readiness_score,
       sold AND (item_group || brand) IS NULL OR stocked AND NOT (has_bom AND stock_uom IS NOT NULL)
           OR bought AND purchase_uom IS NULL AS incomplete
FROM numbered_items
LEFT JOIN (SELECT DISTINCT item_code, true AS ordered_flag FROM booked_lines) USING (item_code)
