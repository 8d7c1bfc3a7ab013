SELECT name AS work_order_id, production_item AS item_code, qty AS planned_qty, produced_qty, planned_end_date,
       production_status, cards = 0 AND production_status <> 'Completed' AS needs_job_cards,
       late AND active AS running_late, days_overdue, completion_pct
FROM work_order_progress
WHERE needs_job_cards OR running_late
