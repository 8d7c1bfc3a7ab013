WITH taken_back AS (
    SELECT return_against, item_code, count(DISTINCT parent) AS return_count,
           sum(abs(ifnull(qty, 0)))::DECIMAL(28, 6) AS returned_qty, min(posting_date) AS returned_on
    FROM billed_lines WHERE returned GROUP BY ALL
),
sold AS (
    SELECT parent AS return_against, item_code, posting_date, sum(ifnull(qty, 0))::DECIMAL(28, 6) AS sold_qty
    FROM billed_lines WHERE NOT returned GROUP BY parent, item_code, posting_date
)
SELECT return_against, item_code, return_count, returned_qty, sold_qty,
       if(sold_qty IS NULL, 'UNMATCHED', if(returned_qty > sold_qty, 'OVER_RETURNED', 'OK')) AS match_status,
       (returned_on - posting_date)::INT AS days_to_return
FROM taken_back
LEFT JOIN sold USING (return_against, item_code)
