WITH period_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2022-04-01', DATE '2026-02-01', INTERVAL 1 MONTH))) AS month_end
),
standing AS (
    SELECT warehouse, posting_date, qty_after_transaction, stock_value,
           lead(posting_date, 1, 'infinity')
               OVER (PARTITION BY item_code, warehouse ORDER BY posting_date, name) AS until
    FROM live_entries
    WHERE item_code IS NOT NULL AND warehouse IS NOT NULL AND posting_date IS NOT NULL
)
SELECT month_end, warehouse, count(*) AS positions,
       sum(ifnull(qty_after_transaction, 0))::DECIMAL(28, 6) AS closing_qty,
       sum(ifnull(stock_value, 0))::DECIMAL(28, 6) AS closing_value
FROM period_ends
JOIN standing ON posting_date <= month_end AND month_end < until
GROUP BY ALL
