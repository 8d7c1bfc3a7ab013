SELECT 'Items in Critical Stock' AS report, count(*) FILTER (balance <= 0) AS shortfall_count,
       count(*) FILTER (balance < 0) AS negative_stock, count(*) FILTER (balance = 0) AS zero_stock
FROM stocked_positions
