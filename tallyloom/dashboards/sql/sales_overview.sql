WITH periods(period, first_day, last_day) AS (
    VALUES ('now', DATE '2025-04-01', DATE '2026-03-14'), ('then', DATE '2024-04-01', DATE '2025-03-14')
),
cards AS (
    SELECT company, period, unnest(['revenue_net', 'order_count', 'qty_sold', 'return_rate_pct']) AS measure,
           unnest([sum(signed_amount)::DOUBLE, nullif(count(DISTINCT order_id), 0), sum(qty) FILTER (NOT returned),
                   100 * ifnull(sum(qty) FILTER (returned), 0) / nullif(sum(qty), 0)]) AS figure
    FROM (SELECT company, posting_date AS day, signed_amount, qty, returned FROM billed_lines
          UNION ALL BY NAME SELECT company, ordered_on AS day, parent AS order_id FROM booked_lines)
    JOIN periods ON day BETWEEN first_day AND last_day
    GROUP BY company, period
)
SELECT company, measure, max(figure) FILTER (period = 'now') AS "value",
       max(figure) FILTER (period = 'then') AS prior_value,
       100 * ("value" - prior_value) / nullif(abs(prior_value), 0) AS change_pct
FROM cards
GROUP BY company, measure
