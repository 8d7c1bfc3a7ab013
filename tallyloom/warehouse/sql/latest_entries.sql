-- The latest entry of each item in each warehouse, whatever its date.
SELECT *
FROM live_entries
WHERE item_code IS NOT NULL AND warehouse IS NOT NULL
QUALIFY rank() OVER (PARTITION BY item_code, warehouse ORDER BY posting_date DESC NULLS FIRST, name DESC) = 1
