SELECT name AS work_order_id, production_item AS item_code, planned_end_date, days_overdue, completion_pct
FROM work_order_progress
WHERE late AND active
