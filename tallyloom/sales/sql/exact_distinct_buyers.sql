-- The exact counts behind the estimate of distinct buyers.
SELECT item_group, period, count(*) AS line_count, count(DISTINCT customer) AS customers
FROM billed_lines, unnest([strftime(posting_date, '%Y-%m'), strftime(posting_date, '%Y'), 'all']) periods(period)
WHERE NOT returned AND in_calendar
GROUP BY ALL
