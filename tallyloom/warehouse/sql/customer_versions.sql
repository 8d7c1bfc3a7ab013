-- One version per customer and instant, from the master and the change feed.
SELECT *
FROM (SELECT name, modified, NULL AS change_id, false AS deleted, customer_group, territory, credit_limit
      FROM customer_master
      UNION ALL
      SELECT name, modified, change_id, op = 'delete',
             customer_row.customer_group, customer_row.territory, customer_row.credit_limit
      FROM change_log
      WHERE doctype = 'Customer' AND (op = 'delete' OR customer_row IS NOT NULL))
WHERE modified IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, modified ORDER BY change_id DESC NULLS LAST) = 1
