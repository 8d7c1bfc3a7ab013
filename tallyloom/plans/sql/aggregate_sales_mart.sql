SELECT grain, date_trunc(grain, posting_date)::DATE AS period_start, territory,
       sum(signed_amount)::DECIMAL(28, 6) AS revenue_net, sum(qty)::DECIMAL(28, 6) AS invoiced_qty,
       count(DISTINCT parent) AS invoice_count, count(DISTINCT customer) AS customer_count
FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM billed_lines WHERE in_calendar)
GROUP BY ALL
