SELECT (row_number() OVER (ORDER BY revenue DESC, item_name, item_group))::INT AS place, *
FROM (SELECT i.item_name, i.item_group, sum(qty)::DECIMAL(28, 6) AS qty_sold,
             sum(base_net_amount)::DECIMAL(28, 6) AS revenue
      FROM billed_lines JOIN coded_items i USING (item_code)
      WHERE NOT returned
      GROUP BY ALL)
QUALIFY place <= 10
