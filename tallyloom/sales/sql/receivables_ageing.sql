SELECT customer, count(*) AS invoice_count,
       ifnull(sum(owed) FILTER (days <= 0), 0)::DECIMAL(28, 6) AS not_due,
       ifnull(sum(owed) FILTER (days > 0 AND days <= 30), 0)::DECIMAL(28, 6) AS late_1_30,
       ifnull(sum(owed) FILTER (days > 30 AND days <= 60), 0)::DECIMAL(28, 6) AS late_31_60,
       ifnull(sum(owed) FILTER (days > 60 AND days <= 90), 0)::DECIMAL(28, 6) AS late_61_90,
       ifnull(sum(owed) FILTER (days > 90), 0)::DECIMAL(28, 6) AS late_over_90,
       ifnull(sum(owed) FILTER (days IS NULL), 0)::DECIMAL(28, 6) AS undated,
       ifnull(sum(owed), 0)::DECIMAL(28, 6) AS unsettled
FROM (SELECT customer, base_grand_total AS owed, DATE '2026-03-14' - ifnull(due_date, posting_date) AS days
      FROM sales_invoice
      WHERE docstatus = 1 AND status IN ('Unpaid', 'Overdue', 'Partly Paid')
        AND (posting_date > DATE '2026-03-14') IS NOT TRUE)
GROUP BY customer
