SELECT i.brand, customer_group, sum(signed_amount)::DECIMAL(28, 6) AS revenue_net,
       count(DISTINCT parent) AS invoice_count
FROM billed_lines l
JOIN coded_items i USING (item_code)
JOIN active_customers c ON c.name = l.customer AND c.territory IN ('North', 'West', 'South')
WHERE posting_date BETWEEN '2024-04-01' AND '2026-03-14'
  AND item_code IN (SELECT a.parent FROM item_variant_attribute a
                    WHERE attribute = 'COLOUR' AND attribute_value IN ('INK BLUE', 'CHALK', 'SOOT'))
GROUP BY ALL
