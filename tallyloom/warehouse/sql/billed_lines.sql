-- The lines of submitted invoices, with header fields.
SELECT l.*, h.customer, h.company, h.territory, h.posting_date, h.due_date, h.return_against,
       ifnull(h.is_return = 1, false) AS returned,
       if(returned, -l.base_net_amount, l.base_net_amount) AS signed_amount,
       year(h.posting_date) BETWEEN 2020 AND 2030 AS in_calendar
FROM sales_invoice_item l
JOIN sales_invoice h ON h.name = l.parent AND h.docstatus = 1
