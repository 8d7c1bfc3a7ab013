WITH dated AS (SELECT *, date_trunc('month', posting_date) AS first_day FROM billed_lines WHERE in_calendar),
months AS (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day FROM dated)
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month, monthname(first_day) AS month_name,
       ifnull(sum(signed_amount) FILTER (NOT returned), 0)::DECIMAL(28, 6) AS sales_revenue,
       count(DISTINCT parent) FILTER (NOT returned) AS invoices,
       ifnull(sum(signed_amount), 0)::DECIMAL(28, 6) AS net_revenue,
       lag(net_revenue) OVER (ORDER BY first_day) AS prior_net_revenue,
       100 * (net_revenue - prior_net_revenue)::DOUBLE / nullif(abs(prior_net_revenue), 0)::DOUBLE AS change_pct
FROM months
LEFT JOIN dated USING (first_day)
GROUP BY first_day
