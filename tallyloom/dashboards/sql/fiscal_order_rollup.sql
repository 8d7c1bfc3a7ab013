SELECT (4 - bit_count(grouping(fiscal_year, quarter, month, week_of_year)))::INT AS depth,
       fiscal_year, quarter, month, week_of_year, sum(base_net_amount)::DECIMAL(28, 6) AS order_value,
       sum(qty)::DECIMAL(28, 6) AS order_qty, count(DISTINCT parent) AS order_count
FROM (SELECT *, (year(ordered_on) - (month(ordered_on) < 4)::INT)::VARCHAR AS fiscal_year,
             quarter(ordered_on)::INT AS quarter, month(ordered_on)::INT AS month,
             weekofyear(ordered_on)::INT AS week_of_year
      FROM booked_lines WHERE in_calendar)
GROUP BY ROLLUP (fiscal_year, quarter, month, week_of_year)
