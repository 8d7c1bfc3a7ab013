-- The invoice changes that can be applied.
SELECT name, modified, change_id, op = 'delete' AS deleted, invoice_row.docstatus, invoice_row.customer,
       invoice_row.posting_date, invoice_row.due_date, invoice_row.base_net_total, invoice_row.base_grand_total
FROM change_log
WHERE doctype = 'Sales Invoice' AND modified IS NOT NULL AND (op = 'delete' OR invoice_row IS NOT NULL)
