WITH changes AS (
    SELECT DISTINCT change_id, name AS invoice_id, modified, invoice_row.customer
    FROM change_log
    WHERE doctype = 'Sales Invoice' AND modified IS NOT NULL AND invoice_row IS NOT NULL
),
spans AS (
    SELECT *, lead(modified, 1, 'infinity') OVER (PARTITION BY name ORDER BY modified) AS until FROM customer_versions
)
SELECT c.*, v.name IS NOT NULL AS customer_found, customer_group, territory, credit_limit
FROM changes c
LEFT JOIN spans v ON v.name = c.customer AND NOT v.deleted AND v.modified <= c.modified AND c.modified < v.until
