SELECT rank() OVER (ORDER BY w.name) AS fact_key, w.name AS work_order_id, ifnull(item_key, -1) AS item_key,
       production_item AS item_code, bom_no, status, qty AS planned_qty, produced_qty,
       planned_start_date, planned_end_date, actual_start_date, completion_pct, production_status,
       late AS is_overdue, days_overdue, cards AS job_card_count, ifnull(len(materials), 0) AS material_item_count,
       if(cards = 0 AND status IN ('Not Started', 'In Process'), 'MISSING_JOB_CARDS',
          if(late, 'OVERDUE', if(status IN ('Completed', 'Stopped'), upper(status), 'IN_PROGRESS'))) AS readiness_flag,
       company
FROM work_order_progress w
LEFT JOIN coded_items i ON i.item_code = w.production_item
