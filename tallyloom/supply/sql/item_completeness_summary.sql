SELECT scope, count(*) FILTER (NOT incomplete) AS complete_items, count(*) FILTER (incomplete) AS incomplete_items,
       ((2000 * complete_items + count(name)) // nullif(2 * count(name), 0) * 0.1)::DECIMAL(4, 1) AS pct_complete,
       count(*) FILTER (NOT has_bom AND (stocked OR ordered)) AS items_without_bom,
       count(*) FILTER (NOT has_bom AND stocked) AS stock_items_without_bom,
       count(*) FILTER (NOT has_bom AND ordered) AS with_recent_sales
FROM unnest(['all', 'active']) scopes(scope)
LEFT JOIN item_scores ON scope = 'all' OR sold OR stocked
GROUP BY scope
