WITH needs AS (
    SELECT name, item_code, sum(qty)::DECIMAL(28, 6) AS needed_qty,
           sum(needed_qty) OVER (PARTITION BY item_code ORDER BY planned_start_date, name) AS needed_so_far
    FROM open_materials
    GROUP BY name, item_code, planned_start_date
),
stock AS (SELECT item_code, sum(qty_after_transaction) AS qty FROM latest_entries GROUP BY ALL)
SELECT name AS work_order_id, item_code, needed_qty,
       (least(needed_so_far, greatest(qty, 0)) - least(needed_so_far - needed_qty, greatest(qty, 0)))::DECIMAL(28, 6)
           AS allocated_qty,
       (needed_qty - allocated_qty)::DECIMAL(28, 6) AS short_qty
FROM needs
LEFT JOIN stock USING (item_code)
