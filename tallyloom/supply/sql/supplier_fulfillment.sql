SELECT supplier, count(po_id) AS po_lines,
       nullif(count(*) FILTER (received <> 0 AND covered), 0) AS fully_received,
       nullif(count(*) FILTER (received <> 0 AND short), 0) AS partially_received,
       nullif(count(*) FILTER (received = 0), 0) AS not_received
FROM purchase_lines
GROUP BY ALL
