WITH entries AS (
    SELECT *, date_trunc('month', posting_date)::DATE AS month_start,
           bool_or(creation IS NULL OR creation >= '2026-01-01') OVER (PARTITION BY month_start) AS refreshed
    FROM live_entries
    WHERE in_calendar
)
SELECT month_start, item_group, warehouse, count(*) AS entry_count,
       sum(greatest(actual_qty, 0))::DECIMAL(28, 6) AS qty_in, sum(least(actual_qty, 0))::DECIMAL(28, 6) AS qty_out,
       sum(ifnull(stock_value_difference, 0))::DECIMAL(28, 6) AS value_change, refreshed
FROM entries
LEFT JOIN coded_items USING (item_code)
GROUP BY ALL
