SELECT nullif(count(*) FILTER (NOT incomplete), 0) AS complete_items,
       nullif(count(*) FILTER (incomplete), 0) AS incomplete_items,
       ((2000 * complete_items + count(*)) // nullif(2 * count(*), 0) * 0.1)::DECIMAL(4, 1) AS pct_complete
FROM item_scores
WHERE sold OR stocked
