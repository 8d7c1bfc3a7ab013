-- What the delivery forecast learns from and is measured against.
SELECT order_id, placed AS order_date, delivered_on,
       if(delivered_on - placed BETWEEN 0 AND 365, delivered_on - placed, NULL)::INT AS actual_days
FROM (SELECT o.name AS order_id, ifnull(transaction_date, order_date) AS placed, min(v.posting_date) AS delivered_on
      FROM sales_order o
      LEFT JOIN sales_order_item ol ON ol.parent = o.name
      LEFT JOIN billed_lines v ON v.so_detail = ol.name AND NOT v.returned
      WHERE o.docstatus = 1
      GROUP BY ALL)
