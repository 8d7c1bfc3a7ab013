WITH arrivals AS (
    SELECT customer, date_trunc('month', min(posting_date)) AS first_day
    FROM billed_lines l JOIN active_customers c ON c.name = l.customer AND in_calendar
    GROUP BY customer
),
months AS (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day FROM arrivals)
SELECT first_day::DATE AS month_start, count(customer) AS new_customers,
       (sum(new_customers) OVER (ORDER BY first_day))::BIGINT AS total_customers
FROM months
LEFT JOIN arrivals USING (first_day)
GROUP BY first_day
