SELECT if(in_calendar, strftime(posting_date, '%Y%m%d')::INT, NULL) AS date_id,
       sum(greatest(actual_qty, 0))::DECIMAL(28, 6) AS qty_in, sum(least(actual_qty, 0))::DECIMAL(28, 6) AS qty_out
FROM live_entries
GROUP BY ALL
