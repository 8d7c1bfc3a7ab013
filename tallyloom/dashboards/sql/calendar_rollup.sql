SELECT (4 - bit_count(grouping(year, month, week_of_year, full_date)))::INT AS depth, year, month, week_of_year,
       full_date,
       sum(signed_amount)::DECIMAL(28, 6) AS revenue_net, count(DISTINCT parent) AS invoice_count
FROM (SELECT *, year(posting_date)::INT AS year, month(posting_date)::INT AS month,
             weekofyear(posting_date)::INT AS week_of_year, posting_date AS full_date
      FROM billed_lines WHERE in_calendar)
GROUP BY ROLLUP (year, month, week_of_year, full_date)
