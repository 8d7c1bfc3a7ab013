SELECT i.item_group, sum(base_net_amount)::DECIMAL(28, 6) AS net_revenue, sum(qty)::DECIMAL(28, 6) AS qty_sold
FROM billed_lines
JOIN coded_items i USING (item_code)
WHERE NOT returned
GROUP BY ALL
