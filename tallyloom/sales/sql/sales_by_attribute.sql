SELECT attribute, attribute_value,
       (sum(qty) FILTER (NOT returned))::DECIMAL(28, 6) AS qty_sold,
       (sum(signed_amount) FILTER (NOT returned))::DECIMAL(28, 6) AS revenue,
       sum(qty)::DECIMAL(28, 6) AS qty_with_returns, sum(signed_amount)::DECIMAL(28, 6) AS revenue_with_returns
FROM billed_lines l
JOIN coded_items USING (item_code)
JOIN item_variant_attribute a ON a.parent = l.item_code AND attribute IN ('COLOUR', 'SIZE', 'COMPOSITION')
GROUP BY ALL
