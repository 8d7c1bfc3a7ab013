SELECT item_code, item_name, count(*) AS warehouses_short
FROM stocked_positions
WHERE balance <= 0 AND is_sales_item = 1
GROUP BY ALL
