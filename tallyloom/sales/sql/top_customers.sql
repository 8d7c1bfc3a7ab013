SELECT (row_number() OVER (ORDER BY revenue DESC, customer_name, customer_group))::INT AS place, *
FROM (SELECT customer_name, customer_group, sum(base_net_amount)::DECIMAL(28, 6) AS revenue
      FROM billed_lines l JOIN active_customers c ON c.name = l.customer AND NOT returned
      GROUP BY ALL)
QUALIFY place <= 10
