WITH sales AS (
    SELECT c.name AS customer_id, customer_name, base_net_amount,
           unnest([strftime(posting_date, 'm%m'), 'year_revenue']) AS cell
    FROM billed_lines l
    JOIN active_customers c ON c.name = l.customer AND NOT returned AND year(posting_date) = 2025
)
SELECT customer_id, customer_name, coalesce(COLUMNS('^(m[0-9]+|year_revenue)$'), 0)::DECIMAL(28, 6) AS '\1'
FROM sales
PIVOT (sum(base_net_amount) FOR cell IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11',
                                         'm12', 'year_revenue'))
ORDER BY year_revenue DESC, customer_id
LIMIT 10
