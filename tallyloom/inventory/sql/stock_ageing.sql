-- Issues use up receipts from the oldest on; what is left of each receipt is still in stock.
WITH receipts AS (
    SELECT item_code, warehouse, posting_date, DATE '2026-03-14' - posting_date AS age,
           least(greatest(actual_qty, 0),
                 sum(greatest(actual_qty, 0)) OVER (PARTITION BY item_code, warehouse ORDER BY posting_date, name)
                 + sum(least(actual_qty, 0)) OVER (PARTITION BY item_code, warehouse)) AS kept
    FROM live_entries
    WHERE item_code IS NOT NULL AND warehouse IS NOT NULL AND posting_date <= DATE '2026-03-14'
)
SELECT item_code, warehouse, sum(kept)::DECIMAL(28, 6) AS on_hand,
       sum(if(age < 31, kept, 0))::DECIMAL(28, 6) AS qty_0_30,
       sum(if(age > 30 AND age < 91, kept, 0))::DECIMAL(28, 6) AS qty_31_90,
       sum(if(age > 90 AND age < 366, kept, 0))::DECIMAL(28, 6) AS qty_91_365,
       sum(if(age > 365, kept, 0))::DECIMAL(28, 6) AS qty_over_365,
       min(posting_date) AS oldest_date
FROM receipts
WHERE kept > 0
GROUP BY ALL
