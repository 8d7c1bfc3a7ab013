-- What open work orders have yet to consume.
SELECT name, planned_start_date, m.item_code,
       ifnull(m.required_qty, 0)::DECIMAL(28, 6) - ifnull(m.consumed_qty, 0) AS qty
FROM (SELECT name, planned_start_date, unnest(materials) AS m
      FROM work_order
      WHERE docstatus = 1 AND status IN ('Not Started', 'In Process'))
WHERE m.item_code IS NOT NULL AND qty > 0
