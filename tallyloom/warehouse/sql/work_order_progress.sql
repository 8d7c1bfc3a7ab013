-- Submitted work orders with their progress. Completion is taken half-up in whole numbers, to be exact.
SELECT *,
       ifnull(len([c FOR c IN job_cards IF c.docstatus IN (0, 1)]), 0) AS cards,
       ifnull(planned_end_date < DATE '2026-03-14' AND status <> 'Completed', false) AS late,
       if(late, DATE '2026-03-14' - planned_end_date, 0)::INT AS days_overdue,
       if(status = 'Completed', 'Completed',
          if(actual_start_date IS NULL, 'Not Started',
             if(status IN ('In Process', 'Submitted'), 'In Progress', 'Other'))) AS production_status,
       production_status IN ('Not Started', 'In Progress') AS active,
       (produced_qty::DECIMAL(38, 6) * 1000000)::HUGEINT AS made,
       nullif((qty::DECIMAL(38, 6) * 1000000)::HUGEINT, 0) AS planned,
       ((sign(made) * sign(planned) * ((2000 * abs(made) + abs(planned)) // (2 * abs(planned))))::DECIMAL(28, 0) * 0.1)
           ::DECIMAL(28, 1) AS completion_pct
FROM work_order
WHERE docstatus = 1
