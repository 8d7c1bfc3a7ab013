SELECT warehouse, count(balance) AS shortage_count, sum(current_qty)::DECIMAL(28, 6) AS total_shortage_qty
FROM stocked_positions
WHERE balance <= 0
GROUP BY ALL
