WITH turning_points AS (
    SELECT *
    FROM customer_versions
    WINDOW earlier AS (PARTITION BY name ORDER BY modified)
    QUALIFY deleted OR lag(deleted, 1, true) OVER earlier
        OR customer_group IS DISTINCT FROM lag(customer_group) OVER earlier
        OR territory IS DISTINCT FROM lag(territory) OVER earlier
        OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER earlier
)
SELECT name AS customer_id, modified AS effective_date,
       lead(modified) OVER (PARTITION BY name ORDER BY modified) AS end_date,
       end_date IS NULL AS is_current, customer_group, territory, credit_limit
FROM turning_points
QUALIFY NOT deleted
