SELECT rank() OVER (ORDER BY name) AS fact_key, name AS order_id, customer_key, customer, customer_name,
       delivery_date AS expected_delivery_date,
       if(year(delivery_date) BETWEEN 2020 AND 2030, strftime(delivery_date, '%Y%m%d')::INT, -1) AS delivery_date_id,
       status AS order_status,
       if(status = 'Closed', status,
          if(days_left > 7, 'Pending', ['Overdue', 'Due Today', 'Due This Week'][2 + sign(days_left)]))
           AS fulfillment_status,
       days_left < 0 AS is_overdue, greatest(-days_left, 0) AS days_past_due, greatest(days_left, 0) AS days_until_due,
       qty_ordered, line_count, base_net_total AS net_total, base_grand_total AS grand_total, company, territory
FROM order_lateness
