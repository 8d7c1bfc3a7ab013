SELECT 'PO Fulfillment Status' AS report, count(*) FILTER (received <> 0 AND covered) AS fully_received,
       count(*) FILTER (received <> 0 AND short) AS partially_received, count(*) FILTER (received = 0) AS not_received,
       ((2000 * nullif(fully_received, 0) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1) AS pct_fulfilled
FROM purchase_lines
WHERE on_track
