WITH facts AS (
    SELECT item_code, warehouse, in_calendar, posting_date, signed_amount, parent AS invoice FROM billed_lines
    UNION ALL BY NAME SELECT item_code, warehouse, in_calendar, ordered_on AS posting_date, base_net_amount
                      FROM booked_lines
    UNION ALL BY NAME SELECT item_code, warehouse, in_calendar, posting_date, actual_qty FROM live_entries
),
sizes AS (SELECT DISTINCT parent, attribute_value FROM item_variant_attribute WHERE attribute = 'SIZE')
SELECT if(in_calendar, year(posting_date) - (month(posting_date) < 4)::INT, NULL)::VARCHAR AS fiscal_year,
       item_group, company, attribute_value AS size,
       sum(signed_amount)::DECIMAL(28, 6) AS revenue_net, nullif(count(DISTINCT invoice), 0) AS invoice_count,
       sum(base_net_amount)::DECIMAL(28, 6) AS order_value,
       (sum(actual_qty) FILTER (actual_qty > 0))::DECIMAL(28, 6) AS inbound_qty,
       (sum(actual_qty) FILTER (actual_qty < 0))::DECIMAL(28, 6) AS outbound_qty
FROM facts f
LEFT JOIN coded_items i ON i.item_code = f.item_code
LEFT JOIN sizes s ON s.parent = i.item_code
LEFT JOIN leaf_warehouses w ON w.name = f.warehouse
GROUP BY ALL
