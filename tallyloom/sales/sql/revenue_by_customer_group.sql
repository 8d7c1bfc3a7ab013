SELECT customer_group, sum(base_net_amount)::DECIMAL(28, 6) AS revenue, count(DISTINCT customer) AS num_customers
FROM billed_lines l
JOIN active_customers c ON c.name = l.customer AND NOT returned
GROUP BY ALL
