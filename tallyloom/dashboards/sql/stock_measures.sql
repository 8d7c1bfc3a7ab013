WITH entries AS (
    SELECT *, posting_date = max(posting_date) OVER (PARTITION BY item_code) AS on_last_day
    FROM live_entries
    WHERE in_calendar AND item_code IN (SELECT item_code FROM item_master)
)
SELECT item_code, max(qty_after_transaction) FILTER (on_last_day) AS current_stock,
       max(stock_value) FILTER (on_last_day) AS stock_value,
       (sum(actual_qty) FILTER (actual_qty > 0))::DECIMAL(28, 6) AS inbound_qty,
       (sum(actual_qty) FILTER (actual_qty < 0))::DECIMAL(28, 6) AS outbound_qty,
       sum(stock_value_difference)::DECIMAL(28, 6) AS stock_value_change,
       outbound_qty::DOUBLE / nullif(avg(qty_after_transaction), 0)::DOUBLE AS stock_turnover
FROM entries
GROUP BY item_code
