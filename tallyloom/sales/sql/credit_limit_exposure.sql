SELECT *, (unsettled_invoices + unbilled_orders)::DECIMAL(28, 6) AS exposure,
       ifnull(credit_limit > 0 AND exposure > credit_limit, false) AS is_over_limit
FROM (SELECT name AS customer_id, credit_limit,
             (SELECT ifnull(sum(base_grand_total), 0)::DECIMAL(28, 6) FROM sales_invoice
              WHERE customer = c.name AND docstatus = 1 AND status IN ('Unpaid', 'Overdue', 'Partly Paid'))
                 AS unsettled_invoices,
             (SELECT ifnull(sum(base_grand_total), 0)::DECIMAL(28, 6) FROM sales_order
              WHERE customer = c.name AND docstatus = 1 AND status IN ('To Bill', 'To Deliver and Bill'))
                 AS unbilled_orders
      FROM active_customers c)
