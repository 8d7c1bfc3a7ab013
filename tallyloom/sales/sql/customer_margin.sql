WITH daily_rates AS (
    SELECT item_code, warehouse, posting_date AS since, arg_max(valuation_rate, name) AS valuation,
           lead(posting_date, 1, 'infinity') OVER (PARTITION BY item_code, warehouse ORDER BY posting_date) AS until
    FROM live_entries
    WHERE valuation_rate IS NOT NULL AND posting_date IS NOT NULL
    GROUP BY item_code, warehouse, posting_date
),
costed AS (
    SELECT customer, base_net_amount, (qty::DECIMAL(30, 6) * valuation)::DECIMAL(28, 2) AS line_cost
    FROM billed_lines l
    LEFT JOIN daily_rates r
        ON r.item_code = l.item_code AND r.warehouse = l.warehouse AND since <= posting_date AND posting_date < until
    WHERE NOT returned
)
SELECT customer, count(line_cost) AS costed_lines, count(*) - count(line_cost) AS uncosted_lines,
       ifnull(sum(base_net_amount) FILTER (line_cost IS NOT NULL), 0)::DECIMAL(28, 6) AS costed_revenue,
       ifnull(sum(line_cost), 0)::DECIMAL(28, 2) AS cost, (costed_revenue - cost)::DECIMAL(28, 6) AS margin
FROM costed
GROUP BY customer
