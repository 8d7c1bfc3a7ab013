-- All the sizes, in order, of which quantiles are estimated.
SELECT warehouse, if(actual_qty > 0, 'IN', 'OUT') AS movement_type, list_sort(list(abs(actual_qty))) AS sizes
FROM live_entries
WHERE actual_qty <> 0
GROUP BY ALL
