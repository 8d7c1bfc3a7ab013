-- The latest entry within the calendar of each item in each warehouse.
SELECT *
FROM live_entries
WHERE in_calendar AND item_code IS NOT NULL AND warehouse IS NOT NULL
QUALIFY rank() OVER (PARTITION BY item_code, warehouse ORDER BY posting_date DESC, name DESC) = 1
