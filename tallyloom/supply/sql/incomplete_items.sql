SELECT name AS item_id, item_code, item_name, 'INCOMPLETE' AS readiness_status, sales_readiness_score,
       stock_readiness_score
FROM item_scores
WHERE incomplete
