SELECT item_code, place, revenue, 100 * reached / nullif(everything, 0) AS cumulative_pct,
       if(100 * (reached - earned) < 80 * everything, 'A', if(100 * (reached - earned) < 95 * everything, 'B', 'C'))
           AS abc_class
FROM (SELECT *, row_number() OVER ranking AS place, sum(earned) OVER ranking AS reached,
             sum(earned) OVER () AS everything
      FROM (SELECT item_code, ifnull(sum(base_net_amount), 0)::DECIMAL(28, 6) AS revenue,
                   greatest(revenue, 0) AS earned
            FROM billed_lines WHERE NOT returned AND item_code IS NOT NULL GROUP BY item_code)
      WINDOW ranking AS (ORDER BY revenue DESC, item_code))
