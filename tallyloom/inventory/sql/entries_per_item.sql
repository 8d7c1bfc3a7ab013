-- The exact counts behind the estimate of the busiest items.
SELECT item_code, count(*) AS entries
FROM live_entries
WHERE item_code IS NOT NULL
GROUP BY ALL
