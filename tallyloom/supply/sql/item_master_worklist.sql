SELECT name AS item_id, item_code, item_name, incomplete AS is_incomplete,
       sold AND ordered AND NOT has_brand AS sold_without_brand, sales_readiness_score, stock_readiness_score
FROM item_scores
WHERE incomplete OR sold_without_brand
