SELECT year(posting_date)::INT AS year, month(posting_date)::INT AS month,
       sum(signed_amount)::DECIMAL(28, 6) AS net_revenue
FROM billed_lines
WHERE in_calendar
GROUP BY ALL
