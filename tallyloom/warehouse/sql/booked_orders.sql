-- The submitted orders of active customers.
SELECT o.*, c.customer_key, ifnull(o.transaction_date, o.order_date) AS ordered_on
FROM sales_order o
JOIN active_customers c ON c.name = o.customer AND o.docstatus = 1
