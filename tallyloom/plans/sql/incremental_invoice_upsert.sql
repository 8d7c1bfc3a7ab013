WITH loaded AS (SELECT * FROM sales_invoice WHERE docstatus = 1),
winners AS (
    SELECT *, deleted OR docstatus IS DISTINCT FROM 1 AS withdrawn
    FROM invoice_changes
    WHERE modified > (SELECT ifnull(max(modified), '-infinity') FROM loaded)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM winners WHERE NOT withdrawn
    UNION ALL BY NAME
    SELECT l.* REPLACE (ifnull(w.modified, l.modified) AS modified), w.name IS NOT NULL AS withdrawn
    FROM loaded l
    LEFT JOIN winners w ON w.name = l.name
    WHERE w.withdrawn IS NOT false
)
SELECT name AS invoice_id, customer, posting_date, due_date, base_net_total AS net_total,
       base_grand_total AS grand_total,
       modified, withdrawn AS is_deleted
FROM merged
