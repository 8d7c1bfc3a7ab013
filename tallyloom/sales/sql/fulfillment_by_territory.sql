SELECT territory, count(*) AS order_count, count(*) FILTER (days_left < 0) AS overdue_count,
       ((2000 * overdue_count + order_count) // (2 * order_count) * 0.1)::DECIMAL(4, 1) AS overdue_pct
FROM order_lateness
WHERE status <> 'Closed'
GROUP BY territory
