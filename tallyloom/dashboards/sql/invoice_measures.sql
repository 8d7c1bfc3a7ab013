SELECT company, l.territory,
       (sum(signed_amount) FILTER (NOT returned))::DECIMAL(28, 6) AS revenue_sales,
       (sum(signed_amount) FILTER (returned))::DECIMAL(28, 6) AS revenue_returns,
       sum(signed_amount)::DECIMAL(28, 6) AS revenue_net,
       (sum(qty) FILTER (NOT returned))::DECIMAL(28, 6) AS qty_sold,
       sum(qty)::DECIMAL(28, 6) AS invoiced_qty,
       count(DISTINCT parent) AS invoice_count,
       count(DISTINCT ifnull(customer_key, 0)) AS customer_count,
       revenue_sales::DOUBLE / invoice_count AS average_order_value,
       revenue_net::DOUBLE / invoice_count AS revenue_per_invoice,
       revenue_net::DOUBLE / customer_count AS revenue_per_customer,
       avg(signed_amount)::DOUBLE AS average_line_value,
       100 * ifnull(sum(qty) FILTER (returned), 0)::DOUBLE / nullif(invoiced_qty, 0)::DOUBLE AS return_rate_pct
FROM billed_lines l
LEFT JOIN active_customers c ON c.name = l.customer
GROUP BY company, l.territory
