-- The item that each item code stands for.
SELECT *
FROM numbered_items
WHERE item_code IS NOT NULL
QUALIFY item_key = min(item_key) OVER (PARTITION BY item_code)
