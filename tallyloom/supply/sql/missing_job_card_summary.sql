SELECT 'Work Orders Missing Job Cards' AS report, count(name) AS missing_job_cards,
       count(*) FILTER (late) AS missing_overdue, count(*) FILTER (active) AS missing_active
FROM work_order_progress
WHERE cards = 0
