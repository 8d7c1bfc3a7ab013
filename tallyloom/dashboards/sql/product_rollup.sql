SELECT (3 - bit_count(grouping(i.item_group, i.brand, i.item_name)))::INT AS depth, i.item_group, i.brand, i.item_name,
       sum(signed_amount)::DECIMAL(28, 6) AS revenue_net, count(DISTINCT parent) AS invoice_count
FROM billed_lines
JOIN coded_items i USING (item_code)
GROUP BY ROLLUP (i.item_group, i.brand, i.item_name)
