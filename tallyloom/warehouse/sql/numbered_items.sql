-- All items, numbered by id.
SELECT *, rank() OVER (ORDER BY name) AS item_key
FROM item_master
