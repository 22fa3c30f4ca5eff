-- uses: resolved_orders
-- returns: revenue DOUBLE
SELECT * EXCLUDE (customer_key, employee_key),
       CASE WHEN customer_key IS NOT NULL THEN 'employee'
            WHEN employee_key IS NOT NULL THEN 'customer' ELSE 'both' END AS reason
FROM resolved_orders
WHERE customer_key IS NULL OR employee_key IS NULL
