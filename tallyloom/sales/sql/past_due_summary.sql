SELECT 'Orders Past Due' AS report, count(*) AS total_overdue, sum(-days_left)::BIGINT AS total_days_overdue,
       ((20 * total_days_overdue + total_overdue) // (2 * total_overdue) * 0.1)::DECIMAL(28, 1) AS avg_days_overdue,
       max(-days_left) AS max_days_overdue
FROM order_lateness
WHERE days_left < 0
