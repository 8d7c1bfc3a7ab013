SELECT l.item_code, l.warehouse, material_request_type,
       (sum(ifnull(l.qty, 0)) - sum(ifnull(l.ordered_qty, 0)))::DECIMAL(28, 6) AS open_qty,
       count(DISTINCT name) AS request_count, min(schedule_date) AS earliest_expected_date
FROM (SELECT name, material_request_type, schedule_date, unnest(line_items) AS l
      FROM buying_document WHERE doctype = 'Material Request' AND docstatus = 1)
WHERE ifnull(l.qty, 0) > ifnull(l.ordered_qty, 0)
GROUP BY ALL
