WITH parts AS (
    SELECT 'invoice' AS kind, name AS document_id, true AS is_header, docstatus, base_net_total AS amount
    FROM sales_invoice
    UNION ALL SELECT 'invoice', parent, false, NULL, base_net_amount FROM sales_invoice_item
    UNION ALL SELECT 'order', name, true, docstatus, base_net_total FROM sales_order
    UNION ALL SELECT 'order', parent, false, NULL, base_net_amount FROM sales_order_item
),
documents AS (
    SELECT kind, document_id, bool_or(is_header) AS has_header, max(docstatus) AS docstatus,
           ifnull(sum(amount) FILTER (is_header), 0)::DECIMAL(18, 6) AS header_total,
           ifnull(sum(amount) FILTER (NOT is_header), 0)::DECIMAL(28, 6) AS line_total,
           count(*) FILTER (NOT is_header) AS line_count
    FROM parts
    GROUP BY ALL
)
SELECT kind, document_id, if(has_header, if(line_count = 0, 'NO_LINES', 'TOTAL_DIFFERS'), 'NO_HEADER') AS problem,
       header_total, line_total, line_count
FROM documents
WHERE NOT has_header OR docstatus = 1 AND (line_count = 0 OR abs(header_total - line_total) > 0.01)
