SELECT 'Items Without Active BOM' AS report, count(*) FILTER (stocked OR ordered) AS items_without_bom,
       count(*) FILTER (stocked) AS stock_items_without_bom, count(*) FILTER (ordered) AS with_recent_sales
FROM item_scores
WHERE NOT has_bom
