SELECT 100 * ifnull(sum(qty) FILTER (returned), 0)::DOUBLE / nullif(sum(qty), 0)::DOUBLE AS return_rate_pct
FROM billed_lines
