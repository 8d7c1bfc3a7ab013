SELECT name AS item_id, item_code, item_name, sales_readiness_score
FROM item_scores
WHERE sold AND ordered AND NOT has_brand
