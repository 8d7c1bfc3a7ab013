SELECT (3 - bit_count(grouping(c.territory, customer_group, customer_name)))::INT AS depth,
       c.territory, customer_group, customer_name,
       sum(signed_amount)::DECIMAL(28, 6) AS revenue_net, count(DISTINCT customer) AS customer_count
FROM billed_lines l
JOIN active_customers c ON c.name = l.customer
GROUP BY ROLLUP (c.territory, customer_group, customer_name)
