SELECT year(posting_date)::INT AS year, monthname(posting_date) AS month_name,
       sum(signed_amount)::DECIMAL(28, 6) AS revenue, count(DISTINCT parent) AS invoices
FROM billed_lines
WHERE in_calendar AND NOT returned
GROUP BY ALL
