WITH totals AS (
    SELECT production_status, count(*) AS wo_count,
           (10 * sum(completion_pct))::HUGEINT AS tenths, nullif(count(completion_pct), 0) AS measured,
           count(*) FILTER (cards = 0) AS missing_job_cards, count(*) FILTER (cards = 0 AND late) AS missing_overdue,
           count(*) FILTER (cards = 0 AND active) AS missing_active
    FROM work_order_progress
    GROUP BY ROLLUP (production_status)
)
SELECT ifnull(production_status, 'All') AS production_status, wo_count,
       ((sign(tenths) * ((2 * abs(tenths) + measured) // (2 * measured)))::DECIMAL(28, 0) * 0.1)::DECIMAL(28, 1)
           AS avg_completion,
       missing_job_cards, missing_overdue, missing_active
FROM totals
