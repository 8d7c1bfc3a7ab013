WITH delivered AS (
    SELECT voucher_no AS delivery_note, item_code, -ifnull(sum(actual_qty), 0) AS qty
    FROM live_entries WHERE voucher_type = 'Delivery Note' GROUP BY ALL
),
billed AS (
    SELECT delivery_note, item_code, ifnull(sum(if(returned, -abs(qty), qty)), 0) AS qty FROM billed_lines GROUP BY ALL
)
SELECT delivery_note, item_code,
       ifnull(d.qty, 0)::DECIMAL(28, 6) AS delivered_qty, ifnull(b.qty, 0)::DECIMAL(28, 6) AS billed_qty,
       if(billed_qty = 0, 'NOT_BILLED', if(delivered_qty = 0, 'NOT_DELIVERED', 'QTY_DIFFERS')) AS problem
FROM delivered d FULL JOIN billed b USING (delivery_note, item_code)
WHERE delivery_note <> '' AND item_code IS NOT NULL AND delivered_qty <> billed_qty
