WITH facts AS (
    SELECT 'invoice_line' AS fact, customer, item_code, warehouse, posting_date AS day, in_calendar FROM billed_lines
    UNION ALL SELECT 'order_line', customer, item_code, warehouse, ordered_on, in_calendar FROM booked_lines
    UNION ALL SELECT 'stock_movement', NULL, item_code, warehouse, posting_date, in_calendar FROM live_entries
),
pointers(fact, dimension, named, resolves) AS (
    SELECT fact, 'customer', customer, customer IN (SELECT name FROM active_customers) FROM facts
    UNION ALL SELECT fact, 'item', item_code, item_code IN (SELECT item_code FROM coded_items) FROM facts
    UNION ALL SELECT fact, 'warehouse', warehouse, warehouse IN (SELECT name FROM leaf_warehouses) FROM facts
    UNION ALL SELECT fact, 'date', day::VARCHAR, in_calendar FROM facts
),
pairs AS (
    SELECT fact, unnest(['customer', 'item', 'warehouse', 'date']) AS dimension
    FROM unnest(['invoice_line', 'order_line', 'stock_movement']) listed(fact)
)
SELECT pairs.*, count(p.fact) AS fact_rows, count(p.fact) FILTER (resolves IS NOT true) AS unresolved_rows,
       count(DISTINCT named) FILTER (resolves IS NOT true) AS unresolved_values, 0::BIGINT AS orphan_keys
FROM pairs
LEFT JOIN pointers p ON p.fact = pairs.fact AND p.dimension = pairs.dimension
WHERE NOT (pairs.fact = 'stock_movement' AND pairs.dimension = 'customer')
GROUP BY ALL
