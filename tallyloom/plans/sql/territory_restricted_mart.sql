SELECT l.name AS item_id, parent AS invoice_id, posting_date AS invoice_date, c.name AS customer_id, customer_name,
       c.territory, signed_amount AS signed_net_amount
FROM billed_lines l
JOIN active_customers c ON c.name = l.customer AND c.territory IN ('North', 'West')
