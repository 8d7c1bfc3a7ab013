SELECT name AS work_order_id, production_item AS item_code, qty AS planned_qty, produced_qty, planned_end_date,
       cards AS job_card_count
FROM work_order_progress
WHERE cards = 0 AND production_status <> 'Completed'
