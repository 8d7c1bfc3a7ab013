SELECT customer_key, name AS customer_id,
       * EXCLUDE (customer_key, name, creation, modified, disabled, is_internal_customer)
FROM active_customers
