-- What customer segments are learned from.
SELECT c.name AS customer_id, (DATE '2026-03-14' - max(posting_date))::INT AS recency_days,
       count(*) AS invoice_count, ifnull(sum(base_net_total), 0)::DECIMAL(28, 6) AS revenue
FROM sales_invoice v
JOIN active_customers c ON c.name = v.customer
WHERE docstatus = 1 AND is_return IS DISTINCT FROM 1 AND posting_date <= DATE '2026-03-14'
GROUP BY ALL
